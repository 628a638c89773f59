-- What each row of `profile_source` says about its customer.
SELECT s AS source, trim(user_id, ' ') AS customer_id, trim(s.customer_name, ' ') AS customer_name,
       trim(user_email, ' ') AS customer_email, trim(user_phone, ' ') AS customer_phone,
       trim(s.customer_gender, ' ') AS customer_gender, trim(s.age, ' ') AS age_text,
       CASE WHEN regexp_full_match(age_text, '[+-]?(\d+\.?\d*|\.\d+)')
            THEN coalesce(try_cast(age_text AS DECIMAL(38, 0)), try_cast(age_text AS DOUBLE)) END AS years,
       CASE WHEN years IS NULL THEN 'Unknown' WHEN years < 18 THEN 'Under 18' WHEN years <= 25 THEN '18-25'
            WHEN years <= 35 THEN '26-35' WHEN years <= 45 THEN '36-45' WHEN years <= 55 THEN '46-55'
            ELSE '56+' END AS age_group,
       trim(s.customer_city, ' ') AS customer_city, trim(s.user_state, ' ') AS user_state,
       trim(s.user_country, ' ') AS user_country, user_signup_date, trim(s.user_segment, ' ') AS user_segment,
       user_lifetime_value, trim(s.preferred_category, ' ') AS preferred_category,
       row_id, booking_id, booking_date, loaded_at, pass_subscription_id, trim(s.source_file, ' ') AS source_file
FROM profile_source s
WHERE trim(user_id, ' ') <> ''
