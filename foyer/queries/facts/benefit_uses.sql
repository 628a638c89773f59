-- with: booking_rows, current_plan
SELECT subscription_id, customer_id, movie_benefit_limit AS movie_limit, dining_benefit_limit AS dining_limit,
       count(*) FILTER (pass_ticket_discount > 0) AS movie, count(*) FILTER (pass_dining_voucher > 0) AS dining,
       count(*) FILTER (pass_snack_discount > 0) AS snack
FROM booking_rows, current_plan
WHERE is_pass
GROUP BY ALL
