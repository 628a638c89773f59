-- with: audience_rows, dim_movie
SELECT movie_title, event_language, genre, certification, duration_minutes, t.* EXCLUDE (title)
FROM dim_movie
JOIN (
    SELECT title, count(DISTINCT booking_id) AS total_bookings, count(DISTINCT customer_id) AS unique_customers,
           sum(quantity)::BIGINT AS total_tickets_sold, sum(total_amount)::DECIMAL(20, 2) AS total_revenue,
           avg(total_amount)::DECIMAL(30, 8)::DECIMAL(10, 2) AS avg_booking_value,
           max(total_amount) AS max_booking_value,
           count(DISTINCT booking_id) FILTER (customer_gender = 'Male') AS male_bookings,
           count(DISTINCT booking_id) FILTER (customer_gender = 'Female') AS female_bookings,
           count(DISTINCT booking_id) FILTER (age_group = '18-25') AS age_18_25_bookings,
           count(DISTINCT booking_id) FILTER (age_group = '26-35') AS age_26_35_bookings,
           count(DISTINCT booking_id) FILTER (age_group = '36-45') AS age_36_45_bookings,
           count(DISTINCT customer_city) AS cities_with_bookings,
           avg(rating)::DECIMAL(30, 8)::DECIMAL(3, 1) AS avg_customer_rating,
           count(DISTINCT booking_id) FILTER (rating >= 4) AS highly_rated_bookings,
           (100 * highly_rated_bookings / nullif(count(DISTINCT booking_id) FILTER (rating IS NOT NULL), 0))
               ::DECIMAL(30, 8)::DECIMAL(5, 2) AS high_rating_pct,
           min(booking_date) AS first_booking_date, max(booking_date) AS last_booking_date,
           (last_booking_date - first_booking_date)::INT AS days_in_theaters
    FROM audience_rows
    WHERE category = 'Movies'
    GROUP BY title
) t ON title = movie_id
