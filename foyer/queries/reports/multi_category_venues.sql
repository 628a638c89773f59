-- with: dim_venue
SELECT (row_number() OVER (ORDER BY total_bookings DESC, venue_id))::INT AS place, venue_id, venue_name,
       venue_categories, total_bookings
FROM dim_venue
WHERE strpos(venue_categories, ',') > 0
QUALIFY place <= 10
