-- with: reported_days
SELECT booking_date, year, quarter, month, month_name, week_of_year, day_of_month, day_name, is_weekend, is_holiday,
       t.* EXCLUDE (booking_date),
       avg(total_revenue) OVER (ORDER BY booking_date ROWS 6 PRECEDING) AS revenue_7day_ma,
       avg(total_revenue) OVER (ORDER BY booking_date ROWS 29 PRECEDING) AS revenue_30day_ma
FROM (
    SELECT booking_date, ifnull(sum(total_amount), 0)::DECIMAL(20, 2) AS total_revenue,
           ifnull(avg(total_amount), 0)::DECIMAL(30, 8)::DECIMAL(10, 2) AS avg_booking_value,
           ifnull(sum(discount_applied), 0)::DECIMAL(20, 2) AS total_discounts,
           ifnull(sum(convenience_fee), 0)::DECIMAL(20, 2) AS total_convenience_fees,
           count(DISTINCT booking_id) AS total_bookings, count(DISTINCT customer_id) AS unique_customers,
           count(DISTINCT booking_id) FILTER (line = 'Movies') AS movie_bookings,
           count(DISTINCT booking_id) FILTER (line = 'Dining') AS dining_bookings,
           count(DISTINCT booking_id) FILTER (line = 'Events') AS event_bookings,
           sum(if(line = 'Movies', total_amount, 0))::DECIMAL(20, 2) AS movie_revenue,
           sum(if(line = 'Dining', total_amount, 0))::DECIMAL(20, 2) AS dining_revenue,
           sum(if(line = 'Events', total_amount, 0))::DECIMAL(20, 2) AS event_revenue,
           count(DISTINCT booking_id) FILTER (booking_status = 'CONFIRMED') AS confirmed_bookings,
           count(DISTINCT booking_id) FILTER (is_cancelled) AS cancelled_bookings,
           (100 * cancelled_bookings / greatest(total_bookings, 1))::DECIMAL(30, 8)::DECIMAL(5, 2)
               AS cancellation_rate_pct,
           count(DISTINCT booking_id) FILTER (payment_status = 'SUCCESS') AS successful_payments,
           count(DISTINCT booking_id) FILTER (payment_status = 'FAILED') AS failed_payments
    FROM reported_days
    WHERE booking_date >= (SELECT min(booking_date) FROM booking_rows)
    GROUP BY booking_date
) t
JOIN dim_date ON full_date = booking_date
