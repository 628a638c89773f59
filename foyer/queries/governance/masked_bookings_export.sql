SELECT row_id, booking_id, user_id,
       regexp_replace(name, '(?s)^([^ ]+) (.* )?([^ ])[^ ]*$', '\1 \3.') AS customer_name,
       CASE WHEN len(parts) = 2 AND parts[1] <> '' AND strpos(parts[2], '.') > 0
            THEN parts[1][:2] || '****@' || parts[2][1] || '****.' || string_split(parts[2], '.')[-1]
            WHEN parts IS NOT NULL THEN '****' END AS user_email,
       '******' || regexp_extract(regexp_replace(user_phone, '[^0-9]', '', 'g'), '.{4}$') AS user_phone,
       venue_id, booking_date, booking_category, quantity, NULL::DECIMAL(10, 2) AS total_amount
FROM (SELECT *, trim(customer_name, ' ') AS name, string_split(trim(user_email, ' '), '@') AS parts FROM bookings)
