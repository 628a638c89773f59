-- with: inserted_rows AS profile_source, customer_rows
SELECT source.batch_no, customer_id, customer_name, customer_email, customer_phone, customer_gender,
       try_cast(years AS INT) AS age, age_group, customer_city, user_state, user_country, user_signup_date,
       user_segment,
       CASE WHEN user_lifetime_value >= 50000 OR batch_bookings >= 20 THEN 'Platinum'
            WHEN user_lifetime_value >= 25000 OR batch_bookings >= 10 THEN 'Gold'
            WHEN user_lifetime_value >= 10000 OR batch_bookings >= 5 THEN 'Silver'
            ELSE 'Bronze' END AS loyalty_tier,
       user_lifetime_value, preferred_category, passes_shown > 0 AS has_pass_subscription, batch_bookings,
       booking_date, source_file
FROM (
    SELECT *, count(DISTINCT booking_id) OVER staged AS batch_bookings,
           count(pass_subscription_id) OVER (
               PARTITION BY source.batch_no, customer_id, booking_date, source_file, customer_name, customer_email,
                            customer_phone, customer_gender, age_text, customer_city, user_state, user_country,
                            user_signup_date, user_segment, user_lifetime_value, preferred_category
           ) AS passes_shown,
           row_number() OVER (staged ORDER BY booking_date DESC, source.change_id DESC) AS place
    FROM customer_rows
    WINDOW staged AS (PARTITION BY source.batch_no, customer_id)
)
WHERE place = 1
