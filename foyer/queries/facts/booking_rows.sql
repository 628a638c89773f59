-- The raw rows with a booking id, their text trimmed. `line` is null for a row without a category.
SELECT * REPLACE (trim(b.booking_id, ' ') AS booking_id), nullif(trim(user_id, ' '), '') AS customer_id,
       nullif(trim(venue_id, ' '), '') AS venue, nullif(trim(event_name, ' '), '') AS title,
       nullif(trim(pass_subscription_id, ' '), '') AS subscription_id, trim(booking_category, ' ') AS category,
       CASE WHEN category = 'Food Festival' THEN 'Dining' WHEN category IN ('Movies', 'Dining') THEN category
            WHEN category IS NOT NULL THEN 'Events' END AS line,
       subscription_id IS NOT NULL AS is_pass, cancellation_date IS NOT NULL AS is_cancelled,
       date_trunc('month', booking_date)::DATE AS booking_month
FROM bookings b
WHERE trim(b.booking_id, ' ') <> ''
