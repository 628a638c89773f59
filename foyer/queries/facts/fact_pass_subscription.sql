-- with: booking_rows, current_plan
SELECT subscription_id, customer_id, pass_plan_key, start_date, start_date + validity_days AS end_date,
       if(year(start_date) BETWEEN 2025 AND 2030, strftime(start_date, '%Y%m%d')::INT, NULL) AS start_date_key,
       if(year(end_date) BETWEEN 2025 AND 2030, strftime(end_date, '%Y%m%d')::INT, NULL) AS end_date_key,
       date_trunc('month', start_date)::DATE AS cohort_month, date_trunc('quarter', start_date)::DATE AS cohort_quarter,
       CASE WHEN today < start_date THEN 'Pending' WHEN today <= end_date THEN 'Active' ELSE 'Expired' END
           AS subscription_status,
       (today - start_date)::INT AS days_since_purchase, greatest(end_date - today, 0)::INT AS days_until_expiry,
       plan_price AS pass_revenue, movie::DECIMAL(20, 2) AS movie_discounts_given,
       dining::DECIMAL(20, 2) AS dining_discounts_given, snack::DECIMAL(20, 2) AS snack_discounts_given,
       (dining + instant)::DECIMAL(20, 2) AS total_dining_discounts,
       (movie + dining + snack + instant)::DECIMAL(20, 2) AS total_discounts_given,
       (plan_price - total_discounts_given)::DECIMAL(20, 2) AS net_revenue_impact,
       (100 * total_discounts_given / nullif(plan_price, 0))::DECIMAL(30, 8)::DECIMAL(20, 2)
           AS discount_to_revenue_ratio
FROM (
    SELECT subscription_id, customer_id, min(booking_date) AS start_date, DATE '2026-04-15' AS today,
           ifnull(sum(pass_ticket_discount), 0) AS movie, ifnull(sum(pass_dining_voucher), 0) AS dining,
           ifnull(sum(pass_snack_discount), 0) AS snack, ifnull(sum(restaurant_instant_discount), 0) AS instant
    FROM booking_rows
    WHERE is_pass
    GROUP BY subscription_id, customer_id
), current_plan
