-- The 74 fields of a booking file in order, each as name:kind:size:scale.
SELECT field_no::INT AS field_no, split_part(rule, ':', 1) AS column_name, split_part(rule, ':', 2) AS kind,
       try_cast(split_part(rule, ':', 3) AS INT) AS size, try_cast(split_part(rule, ':', 4) AS INT) AS scale
FROM unnest(regexp_extract_all('
    booking_id:text:100 user_id:text:50 customer_name:text:100 customer_city:text:50 venue_id:text:50
    booking_date:date booking_time:time booking_category:text:50 ticket_type:text:50 quantity:number:5:0
    ticket_base_amount:number:10:2 snack_amount:number:10:2 promo_code:text:50 promo_discount:number:10:2
    pass_subscription_id:text:50 pass_ticket_discount:number:10:2 pass_snack_discount:number:10:2
    pass_dining_voucher:number:10:2 restaurant_instant_discount:number:10:2 booking_charge_base:number:10:2
    booking_charge_gst:number:10:2 service_charge:number:10:2 cover_charge_settlement:number:10:2
    tax_amount:number:10:2 discount_applied:number:10:2 convenience_fee:number:10:2 total_amount:number:10:2
    total_savings:number:10:2 payment_method:text:50 payment_status:text:20 rating:number:3:1
    loaded_at:ignored source_file:ignored user_email:text:200 user_phone:text:20 user_state:text:50
    user_country:text:50 user_signup_date:date user_segment:text:20 user_lifetime_value:number:10:2
    preferred_category:text:50 booking_status:text:50 cancellation_date:date cancellation_reason:text:255
    event_name:text:200 genre:text:50 event_language:text:50 duration_minutes:number:5:0 event_type:text:50
    certification:text:10 event_date:date event_time:time venue_name:text:200 venue_type:text:50
    venue_city:text:50 venue_state:text:50 venue_capacity:number:10:0 screen_number:text:50
    seating_section:text:50 latitude:number:10:6 longitude:number:10:6 base_price:number:10:2
    dynamic_pricing_flag:text:10 processing_fee:number:10:2 payment_id:text:100 payment_provider:text:50
    transaction_id:text:100 review_id:text:100 review_text:text:1000 review_date:date review_status:text:50
    venue_pricing_tier:text:50 age:text:50 customer_gender:text:10
', '\S+')) WITH ORDINALITY AS rules(rule, field_no)
