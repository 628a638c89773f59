-- with: dim_venue
SELECT count(*) AS total_venues, count(*) - count(venue_name) AS missing_name,
       count(*) - count(venue_city) AS missing_city, count(*) - count(venue_type) AS missing_type,
       count(*) - count(latitude) AS missing_coordinates
FROM dim_venue
