-- with: dim_venue
SELECT venue_categories, count(*) AS venue_count FROM dim_venue GROUP BY ALL
