-- with: redemption_rows, fact_pass_subscription
SELECT row_id, s.customer_id AS holder_id, subscription_id, booking_id, r.customer_id, booking_date AS redemption_date,
       benefit AS benefit_category, usage_sequence, (booking_date - start_date)::INT AS days_into_pass,
       booking_date BETWEEN start_date AND end_date AS redemption_within_validity, original_amount, discount_amount,
       (original_amount - discount_amount)::DECIMAL(20, 2) AS final_amount, total_amount AS customer_paid_amount,
       (100 * discount_amount / nullif(original_amount, 0))::DECIMAL(30, 8)::DECIMAL(20, 2) AS discount_pct_of_original,
       (100 * discount_amount / nullif(total_amount, 0))::DECIMAL(30, 8)::DECIMAL(20, 2) AS customer_savings_pct,
       is_cancelled
FROM redemption_rows r JOIN fact_pass_subscription s USING (subscription_id)
