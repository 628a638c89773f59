-- with: booking_rows
SELECT cohort_month, year(cohort_month)::INT AS cohort_year, strftime(cohort_month, '%b') AS cohort_month_name,
       booking_month AS activity_month, date_diff('month', cohort_month, booking_month)::INT AS months_since_first,
       cohort_size, count(DISTINCT customer_id) AS active_customers, count(DISTINCT booking_id) AS total_bookings,
       sum(total_amount)::DECIMAL(20, 2) AS total_revenue,
       (100 * active_customers / cohort_size)::DECIMAL(30, 8)::DECIMAL(5, 2) AS retention_rate_pct,
       (total_bookings / active_customers)::DECIMAL(30, 8)::DECIMAL(20, 2) AS bookings_per_customer,
       (total_revenue / active_customers)::DECIMAL(30, 8)::DECIMAL(20, 2) AS revenue_per_customer
FROM booking_rows
JOIN (
    SELECT customer_id, min(booking_month) AS cohort_month, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM booking_rows
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
) USING (customer_id)
GROUP BY cohort_month, booking_month, cohort_size
