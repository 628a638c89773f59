-- with: booking_rows
SELECT venue AS venue_id, booking_date, count(DISTINCT booking_id) AS total_bookings,
       count(DISTINCT customer_id) AS unique_customers,
       count(DISTINCT booking_id) FILTER (is_cancelled) AS cancelled_bookings, sum(quantity)::BIGINT AS tickets_sold,
       sum(total_amount)::DECIMAL(20, 2) AS total_revenue,
       avg(total_amount)::DECIMAL(30, 8)::DECIMAL(10, 2) AS avg_booking_value,
       avg(rating)::DECIMAL(30, 8)::DECIMAL(4, 2) AS avg_rating,
       if(seats > 0 AND tickets_sold IS NOT NULL, least(100, 100 * tickets_sold / seats), NULL)
           ::DECIMAL(30, 8)::DECIMAL(20, 2) AS capacity_utilization_pct,
       (sum(sum(total_amount)) OVER (PARTITION BY venue ORDER BY booking_date RANGE INTERVAL 6 DAY PRECEDING))
           ::DECIMAL(20, 2) AS revenue_7day
FROM booking_rows JOIN (SELECT venue, max(venue_capacity) AS seats FROM booking_rows GROUP BY venue) USING (venue)
GROUP BY venue, booking_date, seats
