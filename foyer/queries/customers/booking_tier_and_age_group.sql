-- with: raw_rows AS profile_source, customer_rows
SELECT row_id, customer_id, booking_date, bookings_so_far,
       CASE WHEN user_lifetime_value >= 50000 OR bookings_so_far >= 20 THEN 'Platinum'
            WHEN user_lifetime_value >= 25000 OR bookings_so_far >= 10 THEN 'Gold'
            WHEN user_lifetime_value >= 10000 OR bookings_so_far >= 5 THEN 'Silver'
            ELSE 'Bronze' END AS loyalty_tier,
       age_group
FROM (
    SELECT *, count(DISTINCT booking_id) OVER (PARTITION BY customer_id ORDER BY booking_date) AS bookings_so_far
    FROM customer_rows
)
