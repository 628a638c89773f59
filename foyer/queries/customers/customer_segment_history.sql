-- with: customer_days
SELECT customer_id, (row_number() OVER in_order)::INT AS version_number, city AS customer_city,
       segment AS user_segment, effective_date,
       lead(effective_date, 1, DATE '9999-12-31') OVER in_order AS expiry_date,
       expiry_date = DATE '9999-12-31' AS is_current,
       lag(segment) OVER in_order AS previous_segment,
       version_number > 1 AND city IS DISTINCT FROM lag(city) OVER in_order AS city_changed,
       CASE WHEN version_number = 1 THEN 'INITIAL_LOAD'
            WHEN previous_segment || '>' || segment IN ('New>Regular', 'New>VIP', 'Regular>VIP') THEN 'SEGMENT_UPGRADED'
            WHEN previous_segment || '>' || segment IN ('Regular>New', 'VIP>New', 'VIP>Regular')
                THEN 'SEGMENT_DOWNGRADED'
            WHEN previous_segment IS DISTINCT FROM segment THEN 'SEGMENT_CHANGED'
            ELSE 'CITY_CHANGED' END AS change_reason
FROM (
    SELECT customer_id, city, segment, min(booking_date) AS effective_date
    FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY booking_date)
                  - row_number() OVER (PARTITION BY customer_id, city, segment ORDER BY booking_date) AS run
        FROM customer_days
    )
    GROUP BY customer_id, city, segment, run
)
WINDOW in_order AS (PARTITION BY customer_id ORDER BY effective_date)
