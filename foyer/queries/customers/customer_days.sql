SELECT trim(user_id, ' ') AS customer_id, booking_date,
       last(trim(customer_city, ' ') ORDER BY loaded_at, row_id) AS city,
       last(trim(user_segment, ' ') ORDER BY loaded_at, row_id) AS segment
FROM bookings
WHERE trim(user_id, ' ') <> ''
GROUP BY ALL
