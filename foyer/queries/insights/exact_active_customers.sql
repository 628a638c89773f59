-- with: booking_rows, dim_date
SELECT full_date AS booking_date, window_days, count(row_id) AS booking_rows, count(DISTINCT customer_id) AS customers
FROM (SELECT full_date, unnest([7, 30]) AS window_days FROM dim_date WHERE full_date <= DATE '2026-04-15')
LEFT JOIN booking_rows b ON b.booking_date <= full_date AND b.booking_date > full_date - window_days
GROUP BY full_date, window_days
