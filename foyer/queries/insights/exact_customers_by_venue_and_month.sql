-- with: booking_rows
SELECT CASE WHEN venue IS NULL THEN if(booking_month IS NULL, 'all', 'month')
            ELSE if(booking_month IS NULL, 'venue', 'venue_month') END AS grain,
       venue AS venue_id, booking_month, count(*) AS booking_rows, count(DISTINCT customer_id) AS customers
FROM booking_rows
WHERE venue IS NOT NULL
GROUP BY CUBE (venue, booking_month)
