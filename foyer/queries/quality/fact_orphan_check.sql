-- with: fact_bookings, dim_movie
SELECT dimension_name, booking_month, count(*) AS orphan_rows, sum(total_amount)::DECIMAL(20, 2) AS orphan_amount,
       fact_rows
FROM (
    SELECT *, date_trunc('month', booking_date)::DATE AS booking_month,
           count(*) OVER (PARTITION BY booking_month) AS fact_rows
    FROM fact_bookings
), (VALUES ('customer'), ('venue'), ('date'), ('movie')) AS dimensions(dimension_name)
WHERE CASE dimension_name
    WHEN 'customer' THEN customer_id IS NULL
    WHEN 'venue' THEN venue_id IS NULL
    WHEN 'date' THEN booking_date_key IS NULL
    ELSE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM dim_movie) END
GROUP BY ALL
