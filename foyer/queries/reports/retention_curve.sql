-- with: customer_cohorts
WITH eligible AS (
    SELECT cohort_month, cohort_size AS size,
           unnest(generate_series(0, date_diff('month', cohort_month, last_month)))::INT AS months_since_first
    FROM (SELECT DISTINCT cohort_month, cohort_size, max(activity_month) OVER () AS last_month FROM customer_cohorts)
), ages AS (
    SELECT months_since_first, count(*) AS cohorts, sum(size)::BIGINT AS eligible_customers,
           ifnull(sum(active_customers), 0)::BIGINT AS active_customers,
           ifnull(sum(total_revenue), 0)::DECIMAL(20, 2) AS total_revenue
    FROM eligible LEFT JOIN customer_cohorts USING (cohort_month, months_since_first)
    GROUP BY months_since_first
)
SELECT *, 100 * active_customers / eligible_customers AS retention_pct,
       total_revenue::DOUBLE / eligible_customers AS revenue_per_customer,
       sum(revenue_per_customer) OVER (ORDER BY months_since_first) AS cumulative_revenue_per_customer
FROM ages
