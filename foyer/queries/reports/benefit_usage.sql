-- with: redemption_rows
SELECT benefit AS benefit_category, benefit_name, count(*) AS redemptions,
       count(DISTINCT subscription_id) AS subscriptions, count(DISTINCT customer_id) AS customers,
       sum(discount_amount)::DECIMAL(20, 2) AS total_discount,
       avg(discount_amount)::DECIMAL(30, 8)::DECIMAL(10, 2) AS avg_discount,
       (rank() OVER (ORDER BY count(*) DESC))::INT AS usage_rank
FROM redemption_rows LEFT JOIN benefit_types USING (benefit_type_id)
GROUP BY benefit, benefit_name
