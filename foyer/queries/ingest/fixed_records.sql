-- The open entries of the quarantine, each with the latest fix for each of its fields.
-- with: open_entries, field_rules
SELECT quarantine_id AS record_id, raw_line, fixes
FROM open_entries
LEFT JOIN (
    SELECT quarantine_id, map_from_entries(list((column_name, new_value))) AS fixes
    FROM (
        SELECT * FROM quarantine_fixes SEMI JOIN field_rules USING (column_name)
        QUALIFY row_number() OVER (PARTITION BY quarantine_id, column_name ORDER BY submitted_at DESC, fix_id DESC) = 1
    )
    GROUP BY quarantine_id
) USING (quarantine_id)
