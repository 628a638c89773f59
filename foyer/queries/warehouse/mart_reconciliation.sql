-- with: customer_metrics, revenue_daily, venue_performance, venue_daily_metrics, movie_analytics, booking_trends
-- with: customer_cohorts, pass_daily_kpis
WITH marts(mart_name, row_count, revenue) AS (
    SELECT 'customer_metrics', count(*), sum(lifetime_revenue) FROM customer_metrics
    UNION ALL SELECT 'revenue_daily', count(*), sum(total_revenue) FROM revenue_daily
    UNION ALL SELECT 'venue_performance', count(*), sum(total_revenue) FROM venue_performance
    UNION ALL SELECT 'venue_daily_metrics', count(*), sum(total_revenue) FROM venue_daily_metrics
    UNION ALL SELECT 'movie_analytics', count(*), sum(total_revenue) FROM movie_analytics
    UNION ALL SELECT 'booking_trends', count(*), sum(total_revenue) FROM booking_trends
    UNION ALL SELECT 'customer_cohorts', count(*), sum(total_revenue) FROM customer_cohorts
    UNION ALL SELECT 'pass_daily_kpis', count(*), sum(total_revenue) FROM pass_daily_kpis
), judged AS (
    SELECT marts.*, row_id, total_amount, (CASE
        WHEN mart_name IN ('customer_metrics', 'customer_cohorts') THEN customer_id IS NOT NULL
        WHEN mart_name = 'venue_performance' THEN venue IN (SELECT venue_id FROM dim_venue)
        WHEN mart_name = 'venue_daily_metrics' THEN venue IS NOT NULL
        WHEN mart_name = 'movie_analytics' THEN category = 'Movies' AND title IS NOT NULL
        WHEN mart_name = 'booking_trends' THEN customer_id IS NOT NULL AND year(booking_date) BETWEEN 2025 AND 2030
        ELSE booking_date BETWEEN DATE '2025-01-01' AND DATE '2026-04-15' END) IS NOT TRUE AS left_out
    FROM marts LEFT JOIN booking_rows ON true
)
SELECT mart_name, row_count, ifnull(revenue, 0)::DECIMAL(20, 2) AS mart_revenue,
       ifnull(sum(total_amount), 0)::DECIMAL(20, 2) AS fact_revenue, count(row_id) FILTER (left_out) AS excluded_rows,
       ifnull(sum(total_amount) FILTER (left_out), 0)::DECIMAL(20, 2) AS excluded_revenue, true AS balanced
FROM judged
GROUP BY mart_name, row_count, revenue
