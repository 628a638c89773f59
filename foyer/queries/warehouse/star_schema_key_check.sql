-- Each surrogate key is stood in for by the business key that determines it.
-- with: dim_date, dim_customer, dim_movie, dim_venue, fact_bookings, fact_benefit_redemption
WITH keys(table_name, key_columns, copies) AS (
    SELECT 'dim_date', ['date_key', 'full_date'], map_values(histogram(full_date)) FROM dim_date
    UNION ALL SELECT 'bookings', ['row_id'], map_values(histogram(row_id)) FROM bookings
    UNION ALL SELECT 'bookings', ['booking_id'], map_values(histogram(booking_id)) FROM bookings
    UNION ALL SELECT 'dim_pass_plan', ['pass_plan_key'], map_values(histogram(pass_plan_key)) FROM pass_plans
    UNION ALL SELECT 'dim_benefit_type', ['benefit_type_key'], map_values(histogram(benefit_type_key))
              FROM benefit_types
    UNION ALL SELECT 'dim_benefit_type', ['benefit_type_id'], map_values(histogram(benefit_type_id)) FROM benefit_types
    UNION ALL SELECT 'dim_customer', ['customer_key', 'customer_id', 'customer_id, version_number'],
                     map_values(histogram(customer_id))
              FROM dim_customer
    UNION ALL SELECT 'dim_movie', ['movie_key', 'movie_id'], map_values(histogram(movie_id)) FROM dim_movie
    UNION ALL SELECT 'dim_venue', ['venue_key', 'venue_id'], map_values(histogram(venue_id)) FROM dim_venue
    UNION ALL SELECT 'fact_bookings', ['booking_id'], map_values(histogram(booking_id)) FROM fact_bookings
    UNION ALL SELECT 'fact_pass_subscription', ['subscription_key'], map_values(histogram(subscription_id))
              FROM fact_pass_subscription
    UNION ALL SELECT 'fact_benefit_redemption', ['redemption_key'],
                     map_values(histogram(booking_id || '|' || benefit_category))
              FROM fact_benefit_redemption
)
SELECT table_name, unnest(key_columns) AS key_column, row_count, repeated_keys, row_count - key_count AS surplus_rows
FROM (
    SELECT *, ifnull(list_sum(copies), 0)::BIGINT AS row_count, ifnull(len(copies), 0) AS key_count,
           ifnull(len([n FOR n IN copies IF n > 1]), 0) AS repeated_keys
    FROM keys
)
