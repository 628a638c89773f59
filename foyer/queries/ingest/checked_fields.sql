-- One row per row of `records` and field: its text, its value if that is readable, and its error if any.
-- with: field_rules
WITH pieces AS (
    SELECT record_id, fixes, (length(raw_line) - length(replace(raw_line, '"', ''))) % 2 = 1 AS bad_quotes,
           regexp_extract_all(raw_line || ',', '((?:[^,"]|"[^"]*")*),', 1) AS pieces
    FROM records
), unquoted AS (
    SELECT record_id, bad_quotes, field_rules.*, trim(pieces[field_no], ' ') AS piece,
           CASE WHEN map_contains(fixes, column_name) THEN trim(fixes[column_name], ' ')
                WHEN piece LIKE '"%"' THEN replace(piece[2:-2], '""', '"')
                ELSE piece END AS content
    FROM pieces, field_rules
), texts AS (
    SELECT *, CASE WHEN content NOT IN ('', 'NULL', 'null', 'None') THEN content END AS raw_value
    FROM unquoted
), judged AS (
    SELECT *, CASE kind
        WHEN 'text' THEN length(raw_value) <= size
        WHEN 'date' THEN regexp_full_match(raw_value, '\d{4}-\d\d-\d\d') AND try_cast(raw_value AS DATE) IS NOT NULL
        WHEN 'time' THEN regexp_full_match(raw_value, '\d\d:[0-5]\d:[0-5]\d') AND raw_value < '24'
        WHEN 'number' THEN regexp_full_match(raw_value, '[+-]?(\d+\.?\d*|\.\d+)') AND coalesce(
            abs(try_cast(raw_value AS DECIMAL(24, 10))) * (10 ** scale)::INT < (10 ** size)::BIGINT - 0.5, false)
        ELSE true END AS readable
    FROM texts
)
SELECT record_id, bad_quotes, field_no, column_name, raw_value, CASE WHEN readable THEN raw_value END AS value,
       CASE WHEN raw_value IS NULL THEN CASE WHEN field_no IN (1, 2, 5, 6) THEN 'MISSING_KEY' END
            WHEN readable THEN NULL
            WHEN field_no = 6 THEN 'BAD_DATE'
            WHEN kind = 'number' THEN 'BAD_NUMBER'
            WHEN kind = 'text' THEN 'TOO_LONG' END AS error_code
FROM judged
