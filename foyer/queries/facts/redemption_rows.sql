-- with: booking_rows
SELECT *, discounts[kind] AS discount_amount, if(kind = 4, snack_amount, ticket_base_amount) AS original_amount,
       ['Movie', 'Dining Voucher', 'Restaurant Instant', 'Snack'][kind] AS benefit,
       ['MOVIE_FREE_TICKET', 'DINING_VOUCHER_250', 'DINING_INSTANT_DISCOUNT_10PCT', 'SNACK_DISCOUNT_20PCT'][kind]
           AS benefit_type_id,
       row_number() OVER (PARTITION BY subscription_id, kind ORDER BY booking_date, row_id) AS usage_sequence
FROM (
    SELECT *, [pass_ticket_discount, pass_dining_voucher, restaurant_instant_discount, pass_snack_discount]
               AS discounts,
           list_position([amount > 0 FOR amount IN discounts], true) AS kind
    FROM booking_rows
    WHERE is_pass
)
WHERE kind > 0
