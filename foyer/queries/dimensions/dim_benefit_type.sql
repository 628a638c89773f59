SELECT * REPLACE (if(benefit_type_id = 'SNACK_DISCOUNT_20PCT', 999, usage_limit) AS usage_limit) FROM benefit_types
