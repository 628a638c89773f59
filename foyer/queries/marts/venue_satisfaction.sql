-- with: booking_rows, dim_venue
SELECT v.venue_id, count(DISTINCT booking_id) AS total_bookings,
       avg(rating)::DECIMAL(30, 8)::DECIMAL(4, 2) AS avg_customer_rating,
       count(DISTINCT booking_id) FILTER (rating IS NOT NULL) AS bookings_with_ratings,
       (100 * count(DISTINCT booking_id) FILTER (rating >= 4) / nullif(bookings_with_ratings, 0))
           ::DECIMAL(30, 8)::DECIMAL(5, 2) AS high_rating_pct,
       count(DISTINCT booking_id) FILTER (is_cancelled) AS cancelled_bookings,
       (100 * cancelled_bookings / nullif(total_bookings, 0))::DECIMAL(30, 8)::DECIMAL(5, 2) AS cancellation_rate_pct,
       count(DISTINCT booking_id) FILTER (is_pass) AS pass_bookings,
       sum(if(is_pass, total_amount, 0))::DECIMAL(20, 2) AS pass_revenue,
       (100 * pass_bookings / nullif(total_bookings, 0))::DECIMAL(30, 8)::DECIMAL(5, 2) AS pass_penetration_pct
FROM (SELECT venue_id FROM dim_venue) v LEFT JOIN booking_rows b ON b.venue = v.venue_id
GROUP BY v.venue_id
