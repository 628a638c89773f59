-- with: booking_rows
SELECT subscription_id, count(DISTINCT ifnull(customer_id, '')) AS holders, first_holder_id, count(*) AS booking_rows,
       count(*) FILTER (customer_id IS DISTINCT FROM first_holder_id) AS other_holder_rows,
       min(booking_date) FILTER (customer_id IS DISTINCT FROM first_holder_id) AS first_shared_date
FROM (
    SELECT *, first_value(customer_id) OVER (PARTITION BY subscription_id ORDER BY booking_date, row_id)
                  AS first_holder_id
    FROM booking_rows
    WHERE is_pass
)
GROUP BY subscription_id, first_holder_id
HAVING holders > 1
