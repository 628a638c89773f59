-- with: dim_venue
SELECT venue_city, venue_state, count(*) AS venues, sum(total_bookings)::BIGINT AS total_bookings
FROM dim_venue
GROUP BY ALL
