-- A customer's masked values are those of their latest row in the export.
-- with: dim_customer, masked_bookings_export
SELECT 'DATA_ENGINEER_ROLE' AS role_name, customer_id, customer_name, customer_email, customer_phone, customer_city,
       loyalty_tier
FROM dim_customer
UNION ALL
SELECT unnest(['ANALYST_ROLE', 'SUPPORT_ROLE']), customer_id, e.customer_name, user_email, user_phone, customer_city,
       loyalty_tier
FROM dim_customer
JOIN (
    SELECT customer_id, last(row_id ORDER BY booking_date, loaded_at, row_id) AS row_id FROM customer_rows GROUP BY ALL
) USING (customer_id)
JOIN masked_bookings_export e USING (row_id)
