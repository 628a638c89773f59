-- with: benefit_uses
SELECT subscription_id, customer_id, movie AS movie_benefits_used, dining AS dining_benefits_used,
       snack AS snack_benefits_used, movie + dining + snack AS total_benefits_redeemed,
       (100 * movie / nullif(movie_limit, 0))::DECIMAL(30, 8)::DECIMAL(20, 2) AS movie_utilization_pct,
       (100 * dining / nullif(dining_limit, 0))::DECIMAL(30, 8)::DECIMAL(20, 2) AS dining_utilization_pct,
       (100 * (movie + dining) / nullif(movie_limit + dining_limit, 0))::DECIMAL(30, 8)::DECIMAL(20, 2)
           AS overall_utilization_pct,
       CASE WHEN movie >= movie_limit AND dining >= dining_limit THEN 'Power User'
            WHEN total_benefits_redeemed > 2 THEN 'Regular User'
            WHEN total_benefits_redeemed > 0 THEN 'Casual User' ELSE 'Underutilizer' END AS customer_type,
       sign(movie) + sign(dining) + sign(snack) > 1 AS is_multi_category
FROM benefit_uses
