-- with: booking_rows, current_plan
SELECT cohort_month, count(*) AS passes, (passes * plan_price)::DECIMAL(20, 2) AS pass_revenue,
       sum(discounts)::DECIMAL(20, 2) AS total_discounts, ifnull(sum(spend), 0)::DECIMAL(20, 2) AS booking_revenue,
       (pass_revenue - total_discounts)::DECIMAL(20, 2) AS net_revenue_impact,
       (100 * net_revenue_impact / nullif(total_discounts, 0))::DECIMAL(30, 8)::DECIMAL(20, 2) AS roi_pct,
       count(*) FILTER (discounts > plan_price) AS loss_making_passes
FROM (
    SELECT min(booking_month) AS cohort_month, sum(total_amount) AS spend,
           sum(list_sum([0, pass_ticket_discount, pass_dining_voucher, pass_snack_discount])) AS discounts
    FROM booking_rows
    WHERE is_pass
    GROUP BY subscription_id
), current_plan
GROUP BY cohort_month, plan_price
