-- with: booking_rows, customer_history
SELECT row_id, booking_id, b.customer_id, booking_date, total_amount, held.version_number,
       held.customer_city AS version_city, latest.customer_city AS current_city
FROM booking_rows b
LEFT JOIN customer_history held
       ON held.customer_id = b.customer_id AND held.effective_date <= booking_date AND held.expiry_date > booking_date
LEFT JOIN customer_history latest ON latest.customer_id = b.customer_id AND latest.is_current
