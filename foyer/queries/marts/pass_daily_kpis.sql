-- with: reported_days
SELECT *, (100 * pass_bookings / nullif(total_bookings, 0))::DECIMAL(30, 8)::DECIMAL(5, 2) AS pass_penetration_pct,
       (100 * pass_revenue / nullif(total_revenue, 0))::DECIMAL(30, 8)::DECIMAL(20, 2) AS pass_revenue_contribution_pct,
       (avg(ifnull(pass_revenue, 0)) OVER last_7)::DECIMAL(30, 8)::DECIMAL(20, 2) AS pass_revenue_7day_ma,
       (avg(pass_revenue) OVER last_30)::DECIMAL(30, 8)::DECIMAL(20, 2) AS pass_revenue_30day_ma,
       (avg(pass_bookings) OVER last_30)::DECIMAL(30, 8)::DECIMAL(20, 2) AS pass_bookings_30day_ma,
       (100 * sum(pass_bookings) OVER last_7 / nullif(sum(total_bookings) OVER last_7, 0))
           ::DECIMAL(30, 8)::DECIMAL(5, 2) AS pass_penetration_7day_ma
FROM (
    SELECT booking_date, booking_date IN (SELECT holiday_date FROM holidays) AS is_holiday,
           count(DISTINCT booking_id) AS total_bookings, count(DISTINCT customer_id) AS total_unique_customers,
           ifnull(sum(total_amount), 0)::DECIMAL(20, 2) AS total_revenue,
           ifnull(sum(quantity), 0)::BIGINT AS total_tickets_sold,
           count(DISTINCT booking_id) FILTER (is_pass) AS pass_bookings,
           count(DISTINCT customer_id) FILTER (is_pass) AS pass_unique_customers,
           sum(if(is_pass, total_amount, 0))::DECIMAL(20, 2) AS pass_revenue,
           sum(if(is_pass, quantity, 0))::BIGINT AS pass_tickets_sold,
           count(DISTINCT booking_id) FILTER (NOT is_pass) AS non_pass_bookings,
           count(DISTINCT customer_id) FILTER (NOT is_pass) AS non_pass_unique_customers,
           sum(if(NOT is_pass, total_amount, 0))::DECIMAL(20, 2) AS non_pass_revenue,
           sum(if(NOT is_pass, quantity, 0))::BIGINT AS non_pass_tickets_sold
    FROM reported_days
    GROUP BY booking_date
)
WINDOW last_7 AS (ORDER BY booking_date ROWS 6 PRECEDING), last_30 AS (ORDER BY booking_date ROWS 29 PRECEDING)
