SELECT * FROM pass_plans WHERE pass_plan_key = (SELECT min(pass_plan_key) FROM pass_plans WHERE is_current)
