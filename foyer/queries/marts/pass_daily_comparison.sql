-- with: reported_days
WITH sides AS (
    SELECT booking_date, is_pass, avg(total_amount) AS amount, avg(quantity) AS party, avg(rating) AS stars,
           100 * count(DISTINCT booking_id) FILTER (is_cancelled) / count(DISTINCT booking_id) AS cancelled
    FROM booking_rows
    GROUP BY booking_date, is_pass
)
SELECT booking_date, d.amount::DECIMAL(30, 8)::DECIMAL(10, 2) AS avg_booking_value,
       p.amount::DECIMAL(30, 8)::DECIMAL(10, 2) AS pass_avg_booking_value,
       n.amount::DECIMAL(30, 8)::DECIMAL(10, 2) AS non_pass_avg_booking_value,
       (p.amount - n.amount)::DECIMAL(30, 8)::DECIMAL(20, 2) AS pass_avg_value_difference,
       (p.party - n.party)::DECIMAL(30, 8)::DECIMAL(20, 2) AS pass_tickets_per_booking_difference,
       p.cancelled::DECIMAL(30, 8)::DECIMAL(5, 2) AS pass_cancellation_rate_pct,
       n.cancelled::DECIMAL(30, 8)::DECIMAL(5, 2) AS non_pass_cancellation_rate_pct,
       p.stars::DECIMAL(30, 8)::DECIMAL(4, 2) AS pass_avg_rating,
       n.stars::DECIMAL(30, 8)::DECIMAL(4, 2) AS non_pass_avg_rating
FROM (SELECT booking_date, avg(total_amount) AS amount FROM reported_days GROUP BY booking_date) d
LEFT JOIN (SELECT * FROM sides WHERE is_pass) p USING (booking_date)
LEFT JOIN (SELECT * FROM sides WHERE NOT is_pass) n USING (booking_date)
