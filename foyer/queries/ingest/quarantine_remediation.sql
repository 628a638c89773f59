-- with: fixed_records AS records, checked_fields
SELECT record_id AS quarantine_id, coalesce(cardinality(fixes), 0)::INT AS fields_fixed, v IS NOT NULL AS resolved,
       v[1] AS booking_id, v[2] AS user_id, v[5] AS venue_id, v[6]::DATE AS booking_date,
       v[10]::DECIMAL(5, 0)::INT AS quantity, v[27]::DECIMAL(10, 2) AS total_amount, v[31]::DECIMAL(3, 1) AS rating
FROM records
LEFT JOIN (
    SELECT record_id, list(value ORDER BY field_no) AS v
    FROM checked_fields
    GROUP BY record_id
    HAVING count(error_code) = 0 AND NOT bool_or(bad_quotes)
) USING (record_id)
