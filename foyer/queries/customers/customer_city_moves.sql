-- with: customer_history
SELECT from_city, to_city, count(*) AS moves, count(DISTINCT customer_id) AS customers,
       count(*) FILTER (lived_there) AS return_moves, avg(days_stayed) AS avg_days_before_move,
       min(moved_on) AS first_move_date, max(moved_on) AS last_move_date
FROM (
    SELECT a.customer_id, a.customer_city AS from_city, b.customer_city AS to_city, b.effective_date AS moved_on,
           b.effective_date - a.effective_date AS days_stayed,
           EXISTS (SELECT 1 FROM customer_history e
                   WHERE e.customer_id = b.customer_id AND e.customer_city = b.customer_city
                     AND e.version_number < b.version_number) AS lived_there
    FROM customer_history a
    JOIN customer_history b ON b.customer_id = a.customer_id AND b.version_number = a.version_number + 1
)
WHERE from_city IS NOT NULL AND to_city IS NOT NULL
GROUP BY from_city, to_city
