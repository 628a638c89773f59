-- Each version, described by all the customer's rows before it expires, with the facts of the current one.
-- with: customer_history, customer_metrics
SELECT h.*, customer_name, customer_email, customer_phone, customer_gender, try_cast(years AS INT) AS age, age_group,
       user_state, user_country, user_signup_date, user_segment,
       CASE WHEN user_lifetime_value >= 50000 OR count(DISTINCT booking_id) OVER version >= 20 THEN 'Platinum'
            WHEN user_lifetime_value >= 25000 OR count(DISTINCT booking_id) OVER version >= 10 THEN 'Gold'
            WHEN user_lifetime_value >= 10000 OR count(DISTINCT booking_id) OVER version >= 5 THEN 'Silver'
            ELSE 'Bronze' END AS loyalty_tier,
       user_lifetime_value, preferred_category, count(pass_subscription_id) OVER version > 0 AS has_pass_subscription,
       source_file,
       if(is_current, (SELECT count(*) FROM booking_rows f WHERE f.customer_id = h.customer_id), NULL) AS fact_rows,
       if(is_current, (SELECT m.lifetime_revenue FROM customer_metrics m WHERE m.customer_id = h.customer_id), NULL)
           AS lifetime_revenue
FROM customer_history h
JOIN customer_rows r ON r.customer_id = h.customer_id AND (is_current OR r.booking_date < expiry_date)
WINDOW version AS (PARTITION BY h.customer_id, version_number)
QUALIFY row_number() OVER (version ORDER BY booking_date DESC, loaded_at DESC, row_id DESC) = 1
