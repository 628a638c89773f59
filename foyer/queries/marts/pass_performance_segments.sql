-- with: benefit_uses
SELECT subscription_id, customer_id, movie AS movie_benefits_used, dining AS dining_benefits_used,
       if(movie_limit <> 0, least(100, 100 * movie / movie_limit), NULL)::DECIMAL(30, 8)::DECIMAL(20, 2)
           AS movie_utilization_pct,
       if(dining_limit <> 0, least(100, 100 * dining / dining_limit), NULL)::DECIMAL(30, 8)::DECIMAL(20, 2)
           AS dining_utilization_pct,
       if(allowed <> 0, least(100, 100 * used / allowed), NULL)::DECIMAL(30, 8)::DECIMAL(20, 2)
           AS overall_utilization_pct,
       if(exhausted, 'Power User', if(2 * used >= allowed, 'Casual User', 'Underutilizer')) AS customer_type,
       exhausted IS TRUE AS is_power_user, (10 * used BETWEEN 5 * allowed AND 8 * allowed) IS TRUE AS is_casual_user,
       (2 * used < allowed) IS TRUE AS is_underutilizer
FROM (
    SELECT *, movie + dining AS used, movie_limit + dining_limit AS allowed,
           movie >= movie_limit AND dining >= dining_limit AS exhausted
    FROM benefit_uses
    WHERE customer_id IS NOT NULL
)
