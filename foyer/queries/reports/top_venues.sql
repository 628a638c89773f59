-- with: dim_venue
SELECT (row_number() OVER (ORDER BY total_bookings DESC, venue_id))::INT AS place, venue_id, venue_name, venue_type,
       venue_city, venue_categories, total_screens, total_bookings, supports_pass_dining, supports_pass_movies
FROM dim_venue
QUALIFY place <= 10
