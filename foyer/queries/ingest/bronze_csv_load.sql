-- The accepted records in the layout of the raw table.
-- with: records, checked_fields
SELECT record_id AS row_id, v[1] AS booking_id, v[2] AS user_id, v[3] AS customer_name, v[4] AS customer_city,
       v[5] AS venue_id, v[6]::DATE AS booking_date, v[7] AS booking_time, v[8] AS booking_category,
       v[9] AS ticket_type, v[10]::DECIMAL(5, 0)::INT AS quantity, v[11]::DECIMAL(10, 2) AS ticket_base_amount,
       v[12]::DECIMAL(10, 2) AS snack_amount, v[13] AS promo_code, v[14]::DECIMAL(10, 2) AS promo_discount,
       v[15] AS pass_subscription_id, v[16]::DECIMAL(10, 2) AS pass_ticket_discount,
       v[17]::DECIMAL(10, 2) AS pass_snack_discount, v[18]::DECIMAL(10, 2) AS pass_dining_voucher,
       v[19]::DECIMAL(10, 2) AS restaurant_instant_discount, v[20]::DECIMAL(10, 2) AS booking_charge_base,
       v[21]::DECIMAL(10, 2) AS booking_charge_gst, v[22]::DECIMAL(10, 2) AS service_charge,
       v[23]::DECIMAL(10, 2) AS cover_charge_settlement, v[24]::DECIMAL(10, 2) AS tax_amount,
       v[25]::DECIMAL(10, 2) AS discount_applied, v[26]::DECIMAL(10, 2) AS convenience_fee,
       v[27]::DECIMAL(10, 2) AS total_amount, v[28]::DECIMAL(10, 2) AS total_savings, v[29] AS payment_method,
       v[30] AS payment_status, v[31]::DECIMAL(3, 1) AS rating, arrived_at AS loaded_at, source_file,
       v[34] AS user_email, v[35] AS user_phone, v[36] AS user_state, v[37] AS user_country,
       v[38]::DATE AS user_signup_date, v[39] AS user_segment, v[40]::DECIMAL(10, 2) AS user_lifetime_value,
       v[41] AS preferred_category, v[42] AS booking_status, v[43]::DATE AS cancellation_date,
       v[44] AS cancellation_reason, v[45] AS event_name, v[46] AS genre, v[47] AS event_language,
       v[48]::DECIMAL(5, 0)::INT AS duration_minutes, v[49] AS event_type, v[50] AS certification,
       v[51]::DATE AS event_date, v[52] AS event_time, v[53] AS venue_name, v[54] AS venue_type, v[55] AS venue_city,
       v[56] AS venue_state, v[57]::DECIMAL(10, 0)::BIGINT AS venue_capacity, v[58] AS screen_number,
       v[59] AS seating_section, v[60]::DECIMAL(10, 6) AS latitude, v[61]::DECIMAL(10, 6) AS longitude,
       v[62]::DECIMAL(10, 2) AS base_price, v[63] AS dynamic_pricing_flag, v[64]::DECIMAL(10, 2) AS processing_fee,
       v[65] AS payment_id, v[66] AS payment_provider, v[67] AS transaction_id, v[68] AS review_id,
       v[69] AS review_text, v[70]::DATE AS review_date, v[71] AS review_status, v[72] AS venue_pricing_tier,
       v[73] AS age, v[74] AS customer_gender
FROM records
JOIN (
    SELECT record_id, list(value ORDER BY field_no) AS v
    FROM checked_fields
    GROUP BY record_id
    HAVING count(error_code) = 0 AND NOT bool_or(bad_quotes)
) USING (record_id)
