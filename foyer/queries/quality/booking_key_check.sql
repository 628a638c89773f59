WITH keyed AS (SELECT * REPLACE (trim(booking_id, ' ') AS booking_id) FROM bookings),
contents AS (
    SELECT booking_id, count(*) AS variants
    FROM (SELECT DISTINCT * EXCLUDE (row_id, loaded_at, source_file) FROM keyed)
    GROUP BY booking_id
)
SELECT booking_id, if(booking_id = '', 'BLANK_KEY', if(variants = 1, 'REPEATED', 'CONFLICTING')) AS problem,
       count(*) AS row_count, count(DISTINCT source_file) AS files, variants,
       ifnull(sum(total_amount) FILTER (place > 1), 0)::DECIMAL(20, 2) AS excess_amount
FROM (SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY loaded_at DESC, row_id DESC) AS place FROM keyed)
JOIN contents USING (booking_id)
GROUP BY booking_id, variants
HAVING count(*) > 1 OR booking_id = ''
