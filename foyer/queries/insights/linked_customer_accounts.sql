WITH RECURSIVE contacts AS (
    SELECT DISTINCT trim(user_id, ' ') AS customer_id, nullif(trim(pass_subscription_id, ' '), '') AS pass,
           translate(trim(user_email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email,
           regexp_replace(user_phone, '[^0-9]', '', 'g') AS phone
    FROM bookings
    WHERE trim(user_id, ' ') <> ''
), links AS (
    SELECT a.customer_id AS a, b.customer_id AS b FROM contacts a JOIN contacts b USING (pass)
    UNION SELECT a.customer_id, b.customer_id FROM contacts a JOIN contacts b USING (email) WHERE email LIKE '%@%'
    UNION SELECT a.customer_id, b.customer_id FROM contacts a JOIN contacts b USING (phone) WHERE length(phone) >= 10
), reached AS (
    SELECT DISTINCT customer_id, customer_id AS other FROM contacts
    UNION SELECT customer_id, b FROM reached JOIN links ON a = other
)
SELECT r.customer_id, min(other) AS group_id, count(DISTINCT other) AS group_size, count(DISTINCT pass) AS group_passes
FROM reached r JOIN contacts c ON c.customer_id = other
GROUP BY r.customer_id
