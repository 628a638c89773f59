-- The first load, without customer_key, whose values are free.
-- with: raw_rows AS profile_source, customer_rows
SELECT customer_id, customer_name, customer_email, customer_phone, customer_gender, try_cast(years AS INT) AS age,
       age_group, customer_city, user_state, user_country, user_signup_date, user_segment,
       CASE WHEN user_lifetime_value >= 50000 OR booked >= 20 THEN 'Platinum'
            WHEN user_lifetime_value >= 25000 OR booked >= 10 THEN 'Gold'
            WHEN user_lifetime_value >= 10000 OR booked >= 5 THEN 'Silver'
            ELSE 'Bronze' END AS loyalty_tier,
       user_lifetime_value, preferred_category, passes_shown > 0 AS has_pass_subscription, 1 AS version_number,
       first_day AS effective_date, DATE '9999-12-31' AS expiry_date, true AS is_current,
       'INITIAL_LOAD' AS change_reason, source_file
FROM customer_rows
JOIN (
    SELECT last(row_id ORDER BY booking_date, loaded_at, row_id) AS row_id, count(DISTINCT booking_id) AS booked,
           count(pass_subscription_id) AS passes_shown, min(booking_date) AS first_day
    FROM customer_rows
    GROUP BY customer_id
) USING (row_id)
