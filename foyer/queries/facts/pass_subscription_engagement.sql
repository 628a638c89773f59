-- with: booking_rows, current_plan
SELECT subscription_id, customer_id, count(DISTINCT booking_id) AS total_bookings,
       count(*) FILTER (category IN ('Movies', 'Movies - Snacks')) AS movie_bookings,
       count(*) FILTER (category = 'Dining') AS dining_bookings,
       count(*) FILTER (category = 'Movies - Snacks' AND snack_amount > 0) AS snack_bookings,
       (7 * total_bookings / nullif(validity_days, 0))::DECIMAL(30, 8)::DECIMAL(20, 2) AS bookings_per_week,
       ifnull(sum(total_amount), 0)::DECIMAL(20, 2) AS total_spend_during_pass,
       (total_spend_during_pass / count(*))::DECIMAL(30, 8)::DECIMAL(10, 2) AS avg_booking_value,
       max(booking_date) AS last_redemption_date, (max(booking_date) - min(booking_date))::INT AS redemption_span_days,
       (SELECT ['Movie', 'Dining', 'Snack'][
                   list_position([f.pass_ticket_discount > 0, f.pass_dining_voucher > 0,
                                  f.pass_snack_discount > 0], true)]
        FROM booking_rows f WHERE f.subscription_id = b.subscription_id
        ORDER BY f.booking_date, f.row_id LIMIT 1) AS first_benefit_type,
       max(payment_method) AS payment_method, 'TXN_' || upper(md5(subscription_id)[:10]) AS transaction_id
FROM booking_rows b, current_plan
WHERE is_pass
GROUP BY subscription_id, customer_id, validity_days
