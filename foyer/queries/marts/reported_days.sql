-- Every reported day with its rows, or with one row of nulls if it has none.
-- with: booking_rows, dim_date
SELECT *
FROM (SELECT full_date AS booking_date FROM dim_date WHERE full_date <= DATE '2026-04-15')
LEFT JOIN booking_rows USING (booking_date)
