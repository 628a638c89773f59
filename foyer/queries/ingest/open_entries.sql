SELECT * FROM quarantined_rows WHERE review_state IS NULL OR review_state NOT IN ('RESOLVED', 'DISCARDED')
