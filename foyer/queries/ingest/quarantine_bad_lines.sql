-- with: csv_dry_run_errors
SELECT source_file, line_no, raw_line,
       string_agg(coalesce(column_name || ':', '') || error_code, ';' ORDER BY field_no) AS errors,
       count(*)::INT AS error_count, 'PENDING' AS review_state, arrived_at AS quarantined_at
FROM csv_dry_run_errors JOIN landing_lines USING (source_file, line_no)
GROUP BY source_file, line_no, raw_line, arrived_at
