-- with: customer_metrics
WITH described AS (
    SELECT 'customer_gender' AS attribute, customer_gender AS attribute_value, * FROM customer_metrics
    UNION ALL SELECT 'age_group', age_group, * FROM customer_metrics
    UNION ALL SELECT 'loyalty_tier', loyalty_tier, * FROM customer_metrics
    UNION ALL SELECT 'user_state', user_state, * FROM customer_metrics
)
SELECT attribute, attribute_value, customer_status, count(*) AS customers,
       sum(total_bookings)::BIGINT AS total_bookings, sum(lifetime_revenue)::DECIMAL(20, 2) AS total_revenue,
       (100 * count(*) / sum(count(*)) OVER (PARTITION BY attribute, attribute_value))::DECIMAL(30, 8)::DECIMAL(5, 2)
           AS status_share_pct
FROM described
GROUP BY attribute, attribute_value, customer_status
