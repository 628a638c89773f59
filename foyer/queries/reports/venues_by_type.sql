-- with: dim_venue
SELECT venue_type, count(*) AS venues, sum(total_bookings)::BIGINT AS total_bookings,
       avg(venue_rating)::DECIMAL(30, 8)::DECIMAL(3, 1) AS avg_rating,
       count(*) FILTER (supports_pass_dining) AS dining_enabled,
       count(*) FILTER (supports_pass_movies) AS movies_enabled,
       count(*) FILTER (supports_pass_snacks) AS snacks_enabled
FROM dim_venue
GROUP BY ALL
