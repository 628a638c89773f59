-- Without venue_key, whose values are free.
SELECT venue_id, max(trim(venue_name, ' ')) AS venue_name, max(trim(venue_type, ' ')) AS venue_type,
       max(trim(venue_city, ' ')) AS venue_city, max(trim(venue_state, ' ')) AS venue_state,
       max(trim(user_country, ' ')) AS venue_country, max(venue_capacity) AS venue_capacity,
       count(DISTINCT screen_number) AS total_screens,
       coalesce(string_agg(DISTINCT section, ', ' ORDER BY section), '') AS seating_sections,
       avg(latitude)::DECIMAL(30, 12)::DECIMAL(10, 6) AS latitude,
       avg(longitude)::DECIMAL(30, 12)::DECIMAL(10, 6) AS longitude,
       coalesce(string_agg(DISTINCT category, ', ' ORDER BY category), '') AS venue_categories,
       max(trim(venue_pricing_tier, ' ')) AS pricing_tier,
       avg(rating)::DECIMAL(30, 8)::DECIMAL(3, 1) AS venue_rating,
       count(DISTINCT booking_id) FILTER (rating IS NOT NULL) AS total_reviews,
       coalesce(max(pass_dining_voucher), 0) > 0 AS supports_pass_dining,
       coalesce(max(pass_ticket_discount), 0) > 0 AS supports_pass_movies,
       coalesce(max(pass_snack_discount), 0) > 0 AS supports_pass_snacks,
       count(DISTINCT booking_id) AS total_bookings, count(DISTINCT user_id) AS unique_customers,
       min(booking_date) AS first_booking_date, max(booking_date) AS last_booking_date,
       sum(total_amount)::DECIMAL(20, 2) AS total_revenue,
       avg(total_amount)::DECIMAL(30, 8)::DECIMAL(10, 2) AS avg_booking_value
FROM (SELECT *, trim(seating_section, ' ') AS section, trim(booking_category, ' ') AS category FROM bookings)
WHERE trim(venue_id, ' ') <> ''
GROUP BY venue_id
