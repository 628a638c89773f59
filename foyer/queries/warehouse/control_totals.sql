-- The rows and the main amount of the raw table and of each table that is built from it.
-- with: dim_date, dim_movie, dim_venue, dim_customer, fact_bookings, fact_pass_subscription, fact_benefit_redemption
-- with: customer_metrics, revenue_daily, venue_performance, venue_daily_metrics, movie_analytics
-- with: booking_trends, customer_cohorts, pass_performance, pass_daily_kpis
SELECT 'bookings' AS table_name, count(*) AS row_count, sum(total_amount)::DECIMAL(20, 2) AS control_total FROM bookings
UNION ALL SELECT 'dim_date', count(*), NULL FROM dim_date
UNION ALL SELECT 'dim_movie', count(*), sum(total_revenue)::DECIMAL(20, 2) FROM dim_movie
UNION ALL SELECT 'dim_venue', count(*), sum(total_revenue)::DECIMAL(20, 2) FROM dim_venue
UNION ALL SELECT 'dim_customer_initial_load', count(*), NULL FROM dim_customer
UNION ALL SELECT 'fact_bookings', count(*), sum(total_amount)::DECIMAL(20, 2) FROM fact_bookings
UNION ALL SELECT 'fact_pass_subscription', count(*), sum(total_discounts_given)::DECIMAL(20, 2)
          FROM fact_pass_subscription
UNION ALL SELECT 'fact_benefit_redemption', count(*), sum(discount_amount)::DECIMAL(20, 2)
          FROM fact_benefit_redemption
UNION ALL SELECT 'customer_metrics', count(*), sum(lifetime_revenue)::DECIMAL(20, 2) FROM customer_metrics
UNION ALL SELECT 'revenue_daily', count(*), sum(total_revenue)::DECIMAL(20, 2) FROM revenue_daily
UNION ALL SELECT 'venue_performance', count(*), sum(total_revenue)::DECIMAL(20, 2) FROM venue_performance
UNION ALL SELECT 'venue_daily_metrics', count(*), sum(total_revenue)::DECIMAL(20, 2)
          FROM venue_daily_metrics
UNION ALL SELECT 'movie_analytics', count(*), sum(total_revenue)::DECIMAL(20, 2) FROM movie_analytics
UNION ALL SELECT 'booking_trends', count(*), sum(total_revenue)::DECIMAL(20, 2) FROM booking_trends
UNION ALL SELECT 'customer_cohorts', count(*), sum(total_revenue)::DECIMAL(20, 2) FROM customer_cohorts
UNION ALL SELECT 'pass_performance', count(*), sum(total_discounts_given)::DECIMAL(20, 2)
          FROM pass_performance
UNION ALL SELECT 'pass_daily_kpis', count(*), sum(total_revenue)::DECIMAL(20, 2) FROM pass_daily_kpis
