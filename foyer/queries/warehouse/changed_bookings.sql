-- The raw table after the whole change feed.
SELECT * FROM bookings ANTI JOIN booking_changes USING (row_id)
UNION ALL
SELECT * EXCLUDE (change_id, batch_no, changed_at, change_action, is_update)
FROM (SELECT DISTINCT ON (row_id) * FROM booking_changes ORDER BY batch_no DESC, change_id DESC)
WHERE change_action = 'INSERT'
