-- with: open_entries
SELECT CASE WHEN age > 30 THEN '31+' WHEN age > 7 THEN '8-30' WHEN age > 1 THEN '2-7' ELSE '0-1' END AS age_bucket,
       count(*) AS records, count(DISTINCT source_file) AS files, max(age)::INT AS max_age_days,
       min(quarantined_at) AS oldest_at
FROM (SELECT *, greatest(DATE '2026-04-15' - quarantined_at::DATE, 0) AS age FROM open_entries)
GROUP BY age_bucket
