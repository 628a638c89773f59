SELECT review_state, count(*) AS records, count(DISTINCT source_file) AS files,
       (100 * count(*) / (SELECT count(*) FROM quarantined_rows))::DECIMAL(30, 8)::DECIMAL(5, 2) AS share_pct,
       min(quarantined_at) AS oldest_at, max(quarantined_at) AS newest_at,
       avg((epoch_us(resolved_at) - epoch_us(quarantined_at)) / 3600e6) AS avg_hours_to_close
FROM quarantined_rows
GROUP BY review_state
