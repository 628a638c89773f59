-- The days of a run have the same difference between their two row numbers.
-- with: customer_days
SELECT customer_id, (row_number() OVER in_order)::INT AS version_number, city AS customer_city, effective_date,
       lead(effective_date, 1, DATE '9999-12-31') OVER in_order AS expiry_date,
       expiry_date = DATE '9999-12-31' AS is_current,
       if(version_number = 1, 'INITIAL_LOAD', 'CITY_CHANGED') AS change_reason
FROM (
    SELECT customer_id, city, min(booking_date) AS effective_date
    FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY booking_date)
                  - row_number() OVER (PARTITION BY customer_id, city ORDER BY booking_date) AS run
        FROM customer_days
    )
    GROUP BY customer_id, city, run
)
WINDOW in_order AS (PARTITION BY customer_id ORDER BY effective_date)
