-- The lines of finished uploads that are neither header nor blank. Row ids count all lines, file after file.
SELECT *
FROM (
    SELECT row_number() OVER (ORDER BY source_file, line_no) AS record_id, *, NULL::MAP(VARCHAR, VARCHAR) AS fixes
    FROM landing_lines
    WHERE source_file LIKE '%.csv'
)
WHERE line_no > 1 AND trim(raw_line, ' ') <> ''
