-- with: open_entries
WITH codes AS (
    SELECT source_file, e.error_code AS code
    FROM (SELECT source_file, unnest(error_list) AS e FROM quarantined_rows)
    WHERE e.error_code IS NOT NULL
)
SELECT source_file, count(*) AS records,
       (SELECT count(*) FROM open_entries o WHERE o.source_file = q.source_file) AS open_records,
       (SELECT count(*) FROM codes c WHERE c.source_file = q.source_file) AS error_count,
       (SELECT code FROM codes c WHERE c.source_file = q.source_file
        GROUP BY code ORDER BY count(*) DESC, code LIMIT 1) AS top_error_code,
       min(quarantined_at) AS first_quarantined_at, max(quarantined_at) AS last_quarantined_at
FROM quarantined_rows q
GROUP BY source_file
