-- with: audience_rows
SELECT grouping(booking_month, day_name, booking_category, customer_gender, age_group)::INT AS rolled_up,
       booking_month, day_name, booking_category, customer_gender, age_group,
       count(DISTINCT booking_id) AS total_bookings, count(DISTINCT customer_id) AS unique_customers,
       sum(total_amount)::DECIMAL(20, 2) AS total_revenue, sum(quantity)::BIGINT AS total_tickets
FROM (
    SELECT * REPLACE (ifnull(line, 'Events') AS booking_category), strftime(booking_date, '%a') AS day_name
    FROM audience_rows
    WHERE customer_id IS NOT NULL AND year(booking_date) BETWEEN 2025 AND 2030
)
GROUP BY CUBE (booking_month, day_name, booking_category, customer_gender, age_group)
HAVING count(*) > 0
