-- with: audience_rows
SELECT *, (total_bookings / unique_customers)::DECIMAL(30, 8)::DECIMAL(20, 2) AS bookings_per_customer
FROM (
    SELECT year(booking_date)::INT AS year, month(booking_date)::INT AS month,
           strftime(booking_date, '%b') AS month_name, strftime(booking_date, '%V')::INT AS week_of_year,
           strftime(booking_date, '%a') AS day_name, isodow(booking_date) > 5 AS is_weekend,
           ifnull(line, 'Events') AS booking_category, customer_gender, age_group, loyalty_tier, customer_city,
           count(DISTINCT booking_id) AS total_bookings, count(DISTINCT customer_id) AS unique_customers,
           sum(total_amount)::DECIMAL(20, 2) AS total_revenue,
           avg(total_amount)::DECIMAL(30, 8)::DECIMAL(10, 2) AS avg_booking_value,
           sum(quantity)::BIGINT AS total_tickets
    FROM audience_rows
    WHERE customer_id IS NOT NULL AND year(booking_date) BETWEEN 2025 AND 2030
    GROUP BY ALL
)
