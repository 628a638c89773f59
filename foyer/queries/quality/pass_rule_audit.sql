-- with: booking_rows, current_plan
WITH offered AS (
    SELECT row_id, subscription_id, booking_date, first_day + validity_days AS last_day,
           unnest(['Movie', 'Dining', 'Snack']) AS benefit,
           unnest([pass_ticket_discount, pass_dining_voucher, pass_snack_discount]) AS discount_amount,
           unnest([movie_benefit_limit, dining_benefit_limit, NULL]) AS most_uses,
           unnest([NULL, dining_voucher_value, snack_max_discount]) AS cap,
           unnest([quantity < movie_min_tickets, ticket_base_amount < dining_min_bill_amount,
                   snack_amount < snack_min_order]) AS too_small
    FROM (SELECT *, min(booking_date) OVER (PARTITION BY subscription_id) AS first_day FROM booking_rows WHERE is_pass),
         current_plan
), uses AS (
    SELECT *, row_number() OVER (PARTITION BY subscription_id, benefit ORDER BY booking_date, row_id) AS place
    FROM offered
    WHERE discount_amount > 0
)
SELECT row_id, benefit, violation, subscription_id, booking_date, discount_amount
FROM (
    SELECT *, 'EXPIRED' AS violation FROM uses WHERE booking_date > last_day
    UNION ALL SELECT *, 'OVER_LIMIT' FROM uses WHERE place > most_uses
    UNION ALL SELECT *, 'BELOW_MINIMUM' FROM uses WHERE too_small
    UNION ALL SELECT *, 'OVER_CAP' FROM uses WHERE discount_amount > cap
)
