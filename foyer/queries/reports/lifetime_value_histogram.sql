-- with: customer_metrics
SELECT customer_status, 5000 * floor(lifetime_revenue / 5000)::BIGINT AS bucket_start, count(*) AS customers,
       sum(lifetime_revenue)::DECIMAL(20, 2) AS total_revenue,
       count(*) / sum(count(*)) OVER (PARTITION BY customer_status) AS share_of_status
FROM customer_metrics
GROUP BY customer_status, bucket_start
