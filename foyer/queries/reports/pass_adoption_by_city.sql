-- with: booking_rows, dim_customer
SELECT *, rank() OVER (ORDER BY adoption_pct DESC) AS adoption_rank
FROM (
    SELECT c.customer_city, count(DISTINCT customer_id) AS customers,
           count(DISTINCT customer_id) FILTER (is_pass) AS subscribers,
           count(DISTINCT subscription_id) AS subscriptions,
           (100 * subscribers / customers)::DECIMAL(30, 8)::DECIMAL(5, 2) AS adoption_pct
    FROM dim_customer c LEFT JOIN booking_rows USING (customer_id)
    GROUP BY c.customer_city
)
