-- with: bronze_csv_load
SELECT source_file, newly_loaded, count(*) AS row_count, sum(total_amount)::DECIMAL(20, 2) AS total_amount,
       max(booking_date) AS last_booking_date
FROM (
    SELECT *, false AS newly_loaded FROM bookings
    UNION ALL
    SELECT *, true FROM bronze_csv_load ANTI JOIN bookings USING (source_file)
)
GROUP BY source_file, newly_loaded
