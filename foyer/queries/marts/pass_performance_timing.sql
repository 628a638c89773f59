-- with: fact_pass_subscription, redemption_rows
WITH typed AS (
    SELECT subscription_id, booking_date, row_id, benefit_category
    FROM redemption_rows JOIN benefit_types USING (benefit_type_id)
), dated AS (
    SELECT subscription_id, customer_id, start_date,
           (SELECT min(booking_date) FROM redemption_rows r WHERE r.subscription_id = s.subscription_id) AS first_day,
           (SELECT max(booking_date) FROM typed t WHERE t.subscription_id = s.subscription_id) AS last_day
    FROM fact_pass_subscription s
    WHERE customer_id IS NOT NULL
)
SELECT subscription_id, customer_id, first_day AS first_redemption_date, last_day AS last_redemption_date,
       (SELECT arg_min(benefit_category, row_id) FROM typed t
        WHERE t.subscription_id = d.subscription_id AND booking_date = first_day) AS first_benefit_type,
       (first_day - start_date)::INT AS days_to_first_redemption,
       (last_day - start_date)::INT AS days_to_last_redemption, (last_day - first_day)::INT AS redemption_span_days
FROM dated d
