-- with: fact_pass_subscription
SELECT subscription_id, s.customer_id, count(DISTINCT booking_id) AS total_bookings,
       count(DISTINCT booking_id) FILTER (category = 'Movies') AS movie_bookings,
       count(DISTINCT booking_id) FILTER (category = 'Dining') AS dining_bookings,
       count(DISTINCT booking_id) FILTER (category = 'Movies - Snacks') AS snack_bookings,
       ifnull(sum(total_amount), 0)::DECIMAL(20, 2) AS total_spend_during_pass,
       ifnull(avg(total_amount), 0) AS avg_booking_value,
       (7 * total_bookings / nullif(least(end_date, DATE '2026-04-15') - start_date, 0))
           ::DECIMAL(30, 8)::DECIMAL(20, 2) AS bookings_per_week
FROM fact_pass_subscription s JOIN booking_rows USING (subscription_id)
WHERE s.customer_id IS NOT NULL
GROUP BY subscription_id, s.customer_id, start_date, end_date
