-- The booking rows with the customer's profile from the dimension in place of their own.
-- with: booking_rows, dim_customer
SELECT b.* EXCLUDE (customer_gender, customer_city), c.customer_gender, c.age_group, c.loyalty_tier, c.customer_city
FROM booking_rows b LEFT JOIN dim_customer c ON c.customer_id = b.customer_id
