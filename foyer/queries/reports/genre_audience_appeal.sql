-- with: audience_rows, dim_movie
SELECT *, total_bookings / sum(total_bookings) OVER (PARTITION BY genre) AS share_of_genre,
       share_of_genre * sum(total_bookings) OVER ()
           / sum(total_bookings) OVER (PARTITION BY age_group, customer_gender) AS appeal_index
FROM (
    SELECT m.genre, age_group, customer_gender, count(DISTINCT booking_id) AS total_bookings,
           count(DISTINCT customer_id) AS unique_customers, sum(total_amount)::DECIMAL(20, 2) AS total_revenue
    FROM audience_rows JOIN dim_movie m ON movie_id = title
    WHERE category = 'Movies' AND customer_id IS NOT NULL
    GROUP BY ALL
)
