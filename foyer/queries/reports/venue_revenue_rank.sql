-- with: venue_performance
SELECT venue_id, venue_name, venue_city, total_revenue,
       rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS revenue_rank,
       rank() OVER (PARTITION BY venue_city ORDER BY total_revenue DESC NULLS LAST) AS city_rank
FROM venue_performance
