-- with: booking_rows, redemption_rows, current_plan, dim_date
WITH passes AS (
    SELECT min(booking_date) AS starts, min(booking_date) + validity_days AS ends, plan_price
    FROM booking_rows, current_plan
    WHERE is_pass
    GROUP BY subscription_id, validity_days, plan_price
)
SELECT full_date AS report_date,
       (SELECT count(*) FROM passes WHERE starts = full_date) AS new_passes,
       (SELECT count(*) FROM passes WHERE greatest(starts, ends + 1) = full_date) AS lapsed_passes,
       (SELECT count(*) FROM passes WHERE full_date BETWEEN starts AND ends) AS active_passes,
       (SELECT ifnull(sum(plan_price), 0) FROM passes WHERE starts = full_date)::DECIMAL(20, 2) AS pass_sales,
       count(row_id) AS redemptions,
       count(row_id) FILTER (benefit = 'Movie') AS movie_redemptions,
       count(row_id) FILTER (benefit = 'Dining Voucher') AS dining_voucher_redemptions,
       count(row_id) FILTER (benefit = 'Restaurant Instant') AS restaurant_instant_redemptions,
       count(row_id) FILTER (benefit = 'Snack') AS snack_redemptions,
       ifnull(sum(discount_amount), 0)::DECIMAL(20, 2) AS discounts_redeemed
FROM dim_date LEFT JOIN redemption_rows ON booking_date = full_date
WHERE full_date <= DATE '2026-04-15'
GROUP BY full_date
