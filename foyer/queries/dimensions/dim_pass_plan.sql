SELECT * EXCLUDE (new_price) REPLACE (coalesce(new_price, plan_price) AS plan_price),
       new_price IS NOT NULL AS price_updated
FROM (
    SELECT *, (SELECT u.plan_price FROM plan_price_updates u
               WHERE u.pass_plan_id = p.pass_plan_id AND u.plan_price IS NOT NULL
               ORDER BY update_id DESC LIMIT 1) AS new_price
    FROM pass_plans p
)
