-- with: fact_benefit_redemption, redemption_benefit_details, dim_customer
SELECT subscription_id, customer_id, customer_name, customer_city, plan_name AS pass_plan_name, start_date, end_date,
       cohort_month, replace(subscription_status, 'Pending', 'Future') AS subscription_status, days_until_expiry,
       pass_revenue, ifnull(movie, 0)::DECIMAL(20, 2) AS movie_discounts_given,
       ifnull(dining, 0)::DECIMAL(20, 2) AS dining_discounts_given,
       ifnull(snack, 0)::DECIMAL(20, 2) AS snack_discounts_given,
       ifnull(total, 0)::DECIMAL(20, 2) AS total_discounts_given,
       (pass_revenue - ifnull(total, 0))::DECIMAL(20, 2) AS net_revenue_impact,
       (100 * ifnull(total, 0) / nullif(pass_revenue, 0))::DECIMAL(30, 8)::DECIMAL(20, 2) AS discount_to_revenue_ratio,
       list_count([movie, dining, snack]) > 1 AS is_multi_category
FROM fact_pass_subscription
JOIN dim_customer USING (customer_id)
JOIN pass_plans USING (pass_plan_key)
LEFT JOIN (
    SELECT subscription_id, sum(discount_amount) AS total,
           sum(discount_amount) FILTER (t.benefit_category = 'Movie') AS movie,
           sum(discount_amount) FILTER (t.benefit_category = 'Dining') AS dining,
           sum(discount_amount) FILTER (t.benefit_category = 'Snack') AS snack
    FROM fact_benefit_redemption
    JOIN redemption_benefit_details USING (row_id)
    JOIN benefit_types t USING (benefit_type_key)
    GROUP BY subscription_id
) USING (subscription_id)
