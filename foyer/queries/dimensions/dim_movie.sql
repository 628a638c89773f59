-- Without movie_key, whose values are free.
SELECT trim(event_name, ' ') AS movie_id, trim(event_name, ' ') AS movie_title, max(trim(genre, ' ')) AS genre,
       max(trim(event_language, ' ')) AS event_language, max(duration_minutes) AS duration_minutes,
       max(trim(certification, ' ')) AS certification, max(trim(venue_id, ' ')) AS primary_venue_id,
       max(trim(venue_name, ' ')) AS primary_venue_name, max(trim(venue_city, ' ')) AS primary_venue_city,
       max(trim(ticket_type, ' ')) AS ticket_type_sample, count(DISTINCT booking_id) AS total_bookings,
       min(booking_date) AS first_booking_date, max(booking_date) AS last_booking_date,
       sum(total_amount)::DECIMAL(20, 2) AS total_revenue,
       (total_revenue / total_bookings)::DECIMAL(30, 8)::DECIMAL(20, 2) AS avg_revenue_per_booking
FROM bookings
WHERE trim(event_name, ' ') <> '' AND trim(booking_category, ' ') IN ('Movies', 'Movies - Snacks')
GROUP BY trim(event_name, ' ')
