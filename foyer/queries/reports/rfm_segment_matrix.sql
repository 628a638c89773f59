-- with: customer_values
SELECT recency_score, frequency_score, monetary_score, count(*) AS customers, sum(frequency)::BIGINT AS total_bookings,
       sum(monetary)::DECIMAL(20, 2) AS total_revenue
FROM (
    SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
           (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS frequency_score,
           (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS monetary_score
    FROM customer_values
)
GROUP BY ALL
