-- with: booking_rows
SELECT customer_id, (DATE '2026-04-15' - max(booking_date))::INT AS recency_days,
       count(DISTINCT booking_id) AS frequency, ifnull(sum(total_amount), 0)::DECIMAL(20, 2) AS monetary
FROM booking_rows
WHERE customer_id IS NOT NULL AND booking_date <= DATE '2026-04-15'
GROUP BY customer_id
