-- with: fact_pass_subscription
SELECT *, (100 * subscribers / nullif(customers, 0))::DECIMAL(30, 8)::DECIMAL(5, 2) AS subscriber_pct
FROM (
    SELECT count(DISTINCT subscription_id) AS subscriptions,
           count(DISTINCT subscription_id) FILTER (subscription_status = 'Active') AS active_subscriptions,
           ifnull(subscriptions * any_value(pass_revenue), 0)::DECIMAL(20, 2) AS pass_revenue,
           count(DISTINCT customer_id) AS subscribers,
           (SELECT count(DISTINCT nullif(trim(user_id, ' '), '')) FROM bookings) AS customers
    FROM fact_pass_subscription
)
