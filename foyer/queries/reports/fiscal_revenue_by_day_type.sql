-- with: revenue_daily
WITH types AS (
    SELECT fiscal_year, fiscal_quarter, if(d.is_holiday, 'Holiday', if(d.is_weekend, 'Weekend', 'Weekday')) AS day_type,
           count(*) AS day_count, sum(total_bookings)::BIGINT AS total_bookings,
           sum(total_revenue)::DECIMAL(20, 2) AS total_revenue, avg(total_revenue) AS per_day
    FROM revenue_daily JOIN dim_date d ON full_date = booking_date
    GROUP BY ALL
)
SELECT t.* EXCLUDE (per_day), t.per_day::DECIMAL(30, 8)::DECIMAL(20, 2) AS avg_daily_revenue,
       t.per_day / nullif(w.per_day, 0) AS lift_over_weekday
FROM types t LEFT JOIN (SELECT * FROM types WHERE day_type = 'Weekday') w USING (fiscal_year, fiscal_quarter)
