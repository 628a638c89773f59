-- Without customer_key and venue_key, whose values are free.
-- with: booking_rows
SELECT row_id, booking_id, customer_id, if(venue IN (SELECT venue_id FROM bookings), venue, NULL) AS venue_id,
       CASE WHEN category IN ('Movies', 'Movies - Snacks')
            THEN trim(ifnull(event_name, b.venue_id), ' ') END AS movie_id,
       CASE WHEN year(booking_date) BETWEEN 2025 AND 2030
            THEN strftime(booking_date, '%Y%m%d')::INT END AS booking_date_key,
       category AS booking_category, b.booking_category AS raw_booking_category, booking_status, ticket_type,
       booking_date, booking_time, quantity, ticket_base_amount, snack_amount,
       list_sum([0, ticket_base_amount, snack_amount])::DECIMAL(20, 2) AS gross_amount, promo_code, promo_discount,
       subscription_id AS pass_subscription_id, pass_ticket_discount, pass_snack_discount, pass_dining_voucher,
       restaurant_instant_discount,
       list_sum([0, pass_ticket_discount, pass_snack_discount, pass_dining_voucher])::DECIMAL(20, 2)
           AS total_pass_savings,
       is_pass AS has_pass_benefit, booking_charge_base, booking_charge_gst,
       list_sum([0, booking_charge_base, booking_charge_gst])::DECIMAL(20, 2) AS booking_fee_total, service_charge,
       cover_charge_settlement, tax_amount, discount_applied, convenience_fee, total_amount, total_savings,
       payment_method, payment_status, is_cancelled, rating, loaded_at AS created_at, source_file
FROM booking_rows b
