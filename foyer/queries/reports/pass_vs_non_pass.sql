-- with: booking_rows
SELECT is_pass, count(DISTINCT booking_id) AS total_bookings, count(DISTINCT customer_id) AS unique_customers,
       sum(total_amount)::DECIMAL(20, 2) AS total_revenue,
       avg(total_amount)::DECIMAL(30, 8)::DECIMAL(10, 2) AS avg_booking_value,
       avg(quantity)::DECIMAL(30, 8)::DECIMAL(20, 2) AS avg_tickets,
       avg(rating)::DECIMAL(30, 8)::DECIMAL(4, 2) AS avg_rating,
       (total_bookings / nullif(unique_customers, 0))::DECIMAL(30, 8)::DECIMAL(20, 2) AS bookings_per_customer,
       (100 * count(DISTINCT booking_id) FILTER (is_cancelled) / total_bookings)::DECIMAL(30, 8)::DECIMAL(5, 2)
           AS cancellation_rate_pct
FROM booking_rows
WHERE booking_date BETWEEN DATE '2025-01-01' AND DATE '2026-04-15'
GROUP BY is_pass
