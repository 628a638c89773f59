-- with: redemption_rows
SELECT row_id, 'RED_' || upper(md5(booking_id || benefit)[:12]) AS redemption_id, booking_id,
       benefit AS benefit_category, benefit_type_key, discount_value AS benefit_value,
       if(kind = 2, greatest(ifnull(min_transaction_value, 250) - ticket_base_amount, 0), 0)::DECIMAL(20, 2)
           AS forfeited_amount,
       if(kind = 1, ticket_type, NULL) AS ticket_category, if(kind = 1, quantity, NULL) AS tickets_in_booking,
       if(kind = 1, pass_ticket_discount, NULL) AS free_ticket_price,
       if(kind = 2, discount_value, NULL) AS dining_voucher_value,
       if(kind = 3, discount_value, NULL) AS restaurant_discount_pct,
       if(kind = 3, restaurant_instant_discount, NULL) AS restaurant_discount_amt,
       if(kind = 4, snack_amount, NULL) AS snack_subtotal,
       if(kind = 4, discount_value, NULL) AS snack_discount_pct_applied
FROM redemption_rows LEFT JOIN benefit_types USING (benefit_type_id)
