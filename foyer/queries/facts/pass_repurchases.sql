-- with: booking_rows
SELECT customer_id, count(*) AS total_pass_purchases, count(*) > 1 AS is_repeat_pass_buyer,
       min(bought) AS first_purchase_date, max(bought) AS last_purchase_date, max(gap)::INT AS longest_gap_days
FROM (
    SELECT customer_id, min(booking_date) AS bought,
           bought - lag(bought) OVER (PARTITION BY customer_id ORDER BY bought) AS gap
    FROM booking_rows
    WHERE is_pass AND customer_id IS NOT NULL
    GROUP BY customer_id, subscription_id
)
GROUP BY customer_id
