-- with: changed_bookings, field_rules
WITH counts AS (SELECT row_id, count(DISTINCT change_id) AS change_count FROM booking_changes GROUP BY row_id),
old_rows AS (
    SELECT row_id, total_amount, list_value(UNPACK(COLUMNS(* EXCLUDE (row_id))::VARCHAR)) AS texts FROM bookings
), new_rows AS (
    SELECT row_id, total_amount, list_value(UNPACK(COLUMNS(* EXCLUDE (row_id))::VARCHAR)) AS texts FROM changed_bookings
)
SELECT row_id, if(o.texts IS NULL, 'INSERT', if(n.texts IS NULL, 'DELETE', 'UPDATE')) AS net_action,
       (SELECT string_agg(column_name, ',' ORDER BY field_no) FROM field_rules
        WHERE o.texts IS NOT NULL AND n.texts IS NOT NULL
          AND o.texts[field_no] IS DISTINCT FROM n.texts[field_no]) AS changed_columns,
       change_count, (ifnull(n.total_amount, 0) - ifnull(o.total_amount, 0))::DECIMAL(20, 2) AS amount_delta
FROM counts LEFT JOIN old_rows o USING (row_id) LEFT JOIN new_rows n USING (row_id)
WHERE o.texts IS DISTINCT FROM n.texts
