-- with: booking_rows, dim_customer
SELECT customer_id, c.customer_name, c.customer_gender, c.age_group, c.customer_city, c.user_state, c.user_country,
       c.loyalty_tier, c.user_signup_date, m.* EXCLUDE (customer_id)
FROM dim_customer c
JOIN (
    SELECT customer_id, count(DISTINCT booking_id) AS total_bookings,
           count(DISTINCT booking_id) FILTER (line = 'Movies') AS movie_bookings,
           count(DISTINCT booking_id) FILTER (line = 'Dining') AS dining_bookings,
           count(DISTINCT booking_id) FILTER (line = 'Events') AS event_bookings,
           sum(total_amount)::DECIMAL(20, 2) AS lifetime_revenue, avg(total_amount) AS avg_booking_value,
           max(total_amount) AS max_booking_value, min(total_amount) AS min_booking_value,
           sum(discount_applied)::DECIMAL(20, 2) AS total_discounts_received,
           avg(discount_applied) AS avg_discount_per_booking,
           (100 * total_discounts_received / nullif(sum(total_amount + discount_applied), 0))
               ::DECIMAL(30, 8)::DECIMAL(20, 2) AS discount_rate_pct,
           min(booking_date) AS first_booking_date, max(booking_date) AS last_booking_date,
           (last_booking_date - first_booking_date)::INT AS customer_tenure_days,
           (DATE '2026-04-15' - last_booking_date)::INT AS days_since_last_booking,
           count(DISTINCT booking_date) AS unique_booking_days,
           (total_bookings / nullif(customer_tenure_days, 0))::DECIMAL(30, 8)::DECIMAL(20, 2) AS bookings_per_day,
           count(DISTINCT booking_id) FILTER (is_cancelled) AS cancelled_bookings,
           (100 * cancelled_bookings / nullif(total_bookings, 0))::DECIMAL(30, 8)::DECIMAL(5, 2)
               AS cancellation_rate_pct,
           avg(rating) AS avg_rating_given,
           count(DISTINCT booking_id) FILTER (rating IS NOT NULL) AS bookings_with_reviews,
           CASE WHEN days_since_last_booking <= 30 THEN 'Active' WHEN days_since_last_booking <= 90 THEN 'At Risk'
                WHEN days_since_last_booking <= 180 THEN 'Dormant' ELSE 'Churned' END AS customer_status
    FROM (SELECT customer_id FROM dim_customer) LEFT JOIN booking_rows USING (customer_id)
    GROUP BY customer_id
) m USING (customer_id)
