-- with: booking_rows
SELECT booking_month, ifnull(line, 'Events') AS booking_category, list(total_amount ORDER BY total_amount) AS amounts
FROM booking_rows
WHERE total_amount IS NOT NULL
GROUP BY 1, 2
