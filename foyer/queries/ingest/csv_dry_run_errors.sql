-- with: records, checked_fields
SELECT source_file, line_no, field_no, column_name, error_code, raw_value
FROM checked_fields JOIN records USING (record_id)
WHERE NOT bad_quotes AND error_code IS NOT NULL
UNION ALL
SELECT source_file, line_no, 0, NULL, 'BAD_QUOTES', NULL
FROM checked_fields JOIN records USING (record_id)
WHERE bad_quotes AND field_no = 1
