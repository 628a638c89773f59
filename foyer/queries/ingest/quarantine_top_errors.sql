-- with: open_entries
SELECT e.column_name, e.error_code, count(DISTINCT quarantine_id) AS records,
       count(DISTINCT quarantine_id) FILTER (is_open) AS open_records, count(DISTINCT source_file) AS files,
       rank() OVER (ORDER BY count(DISTINCT quarantine_id) DESC) AS error_rank
FROM (
    SELECT quarantine_id, source_file, unnest(error_list) AS e,
           quarantine_id IN (SELECT quarantine_id FROM open_entries) AS is_open
    FROM quarantined_rows
)
WHERE e IS NOT NULL
GROUP BY e.column_name, e.error_code
