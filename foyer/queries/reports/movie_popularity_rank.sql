-- with: movie_analytics
SELECT movie_title, genre, total_bookings, total_revenue, avg_customer_rating,
       rank() OVER (ORDER BY total_bookings DESC) AS popularity_rank,
       rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS revenue_rank,
       rank() OVER (ORDER BY avg_customer_rating DESC NULLS LAST) AS rating_rank,
       rank() OVER (PARTITION BY genre ORDER BY total_bookings DESC) AS genre_rank
FROM movie_analytics
