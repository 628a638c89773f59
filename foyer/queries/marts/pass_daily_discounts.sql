-- with: reported_days
SELECT booking_date,
       sum(list_sum([0, pass_ticket_discount, pass_dining_voucher, pass_snack_discount, restaurant_instant_discount]))
           ::DECIMAL(20, 2) AS total_pass_discounts_given,
       sum(if(is_pass, pass_ticket_discount, 0))::DECIMAL(20, 2) AS pass_movie_discounts,
       sum(if(is_pass, pass_dining_voucher, 0))::DECIMAL(20, 2) AS pass_dining_vouchers,
       sum(if(is_pass, pass_snack_discount, 0))::DECIMAL(20, 2) AS pass_snack_discounts,
       sum(if(is_pass, restaurant_instant_discount, 0))::DECIMAL(20, 2) AS pass_restaurant_instant_discounts,
       (100 * total_pass_discounts_given / nullif(sum(total_amount) FILTER (is_pass), 0))
           ::DECIMAL(30, 8)::DECIMAL(20, 2) AS pass_discount_rate_pct,
       count(DISTINCT booking_id) FILTER (is_pass AND line = 'Movies') AS pass_movie_bookings,
       count(DISTINCT booking_id) FILTER (is_pass AND line = 'Dining') AS pass_dining_bookings,
       count(DISTINCT booking_id) FILTER (is_pass AND category = 'Movies - Snacks') AS pass_snack_bookings,
       count(DISTINCT booking_id) FILTER (NOT is_pass AND line = 'Movies') AS non_pass_movie_bookings,
       count(DISTINCT booking_id) FILTER (NOT is_pass AND line = 'Dining') AS non_pass_dining_bookings,
       count(DISTINCT booking_id) FILTER (NOT is_pass AND category = 'Movies - Snacks') AS non_pass_snack_bookings
FROM reported_days
GROUP BY booking_date
