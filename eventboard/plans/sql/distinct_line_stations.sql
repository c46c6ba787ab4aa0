-- Each line's stations once, from the stop with the smallest (order, stop_id).
WITH line_stops AS (
    SELECT 'red' AS line, * FROM (SELECT DISTINCT * FROM stops) WHERE red
    UNION ALL SELECT 'blue', * FROM (SELECT DISTINCT * FROM stops) WHERE blue
    UNION ALL SELECT 'green', * FROM (SELECT DISTINCT * FROM stops) WHERE green
)
SELECT line, station_id, station_name, "order" FROM (
    SELECT *, row_number() OVER (PARTITION BY line, station_id
                                 ORDER BY "order" NULLS LAST, stop_id, station_name) AS rn FROM line_stops)
WHERE rn = 1
