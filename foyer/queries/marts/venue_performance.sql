-- with: booking_rows, dim_venue
SELECT v.venue_id, v.venue_name, v.venue_type, v.venue_city, v.venue_capacity,
       count(DISTINCT booking_id) AS total_bookings, count(DISTINCT customer_id) AS unique_customers,
       count(DISTINCT booking_date) AS days_with_bookings,
       (total_bookings / nullif(unique_customers, 0))::DECIMAL(30, 8)::DECIMAL(20, 2) AS bookings_per_customer,
       sum(total_amount)::DECIMAL(20, 2) AS total_revenue,
       avg(total_amount)::DECIMAL(30, 8)::DECIMAL(10, 2) AS avg_booking_value,
       (total_revenue / total_bookings)::DECIMAL(30, 8)::DECIMAL(20, 2) AS revenue_per_booking,
       sum(quantity)::BIGINT AS total_tickets_sold,
       (total_tickets_sold / total_bookings)::DECIMAL(30, 8)::DECIMAL(20, 2) AS avg_tickets_per_booking,
       if(v.venue_capacity > 0 AND total_tickets_sold IS NOT NULL,
          least(100, 100 * total_tickets_sold / (v.venue_capacity * days_with_bookings)), NULL)
           ::DECIMAL(30, 8)::DECIMAL(20, 2) AS avg_capacity_utilization_pct,
       count(DISTINCT booking_id) FILTER (line = 'Movies') AS movie_bookings,
       count(DISTINCT booking_id) FILTER (line = 'Dining') AS dining_bookings,
       count(DISTINCT booking_id) FILTER (line = 'Events') AS event_bookings,
       sum(if(line = 'Movies', total_amount, 0))::DECIMAL(20, 2) AS movie_revenue,
       sum(if(line = 'Dining', total_amount, 0))::DECIMAL(20, 2) AS dining_revenue,
       sum(if(line = 'Events', total_amount, 0))::DECIMAL(20, 2) AS event_revenue,
       min(booking_date) AS first_booking_date, max(booking_date) AS last_booking_date,
       (last_booking_date - first_booking_date)::INT AS days_active,
       (DATE '2026-04-15' - last_booking_date)::INT AS days_since_last_booking,
       CASE WHEN days_since_last_booking > 90 THEN 'Inactive' WHEN days_since_last_booking > 30 THEN 'Low Activity'
            WHEN days_since_last_booking IS NOT NULL THEN 'Active' ELSE 'No Bookings' END AS venue_status
FROM (SELECT venue_id, venue_name, venue_type, venue_city, venue_capacity FROM dim_venue) v
LEFT JOIN booking_rows b ON b.venue = v.venue_id
GROUP BY 1, 2, 3, 4, 5
