SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS full_date, day(d)::INT AS day_of_month,
       dayofweek(d)::INT AS day_of_week, strftime(d, '%a') AS day_name, isodow(d) > 5 AS is_weekend,
       strftime(d, '%V')::INT AS week_of_year, month(d)::INT AS month, strftime(d, '%b') AS month_name,
       strftime(d, '%b') AS month_short, strftime(d, '%b-%Y') AS month_year, quarter(d)::INT AS quarter,
       format('Q{}', quarter(d)) AS quarter_name, format('Q{}-{}', quarter(d), year(d)) AS quarter_year,
       year(d)::INT AS year, (year(d) - (quarter(d) = 1)::INT)::INT AS fiscal_year,
       [4, 1, 2, 3][quarter(d)] AS fiscal_quarter,
       format('FQ{}-FY{}', fiscal_quarter, fiscal_year) AS fiscal_quarter_year,
       d IN (SELECT holiday_date FROM holidays) AS is_holiday,
       (SELECT min(h.holiday_name) FROM holidays h WHERE holiday_date = d) AS holiday_name
FROM (SELECT range::DATE AS d FROM range(DATE '2025-01-01', DATE '2031-01-01', INTERVAL 1 DAY))
