-- Each distinct stop on every line whose flag is true.
WITH line_stops AS (
    SELECT 'red' AS line, * FROM (SELECT DISTINCT * FROM stops) WHERE red
    UNION ALL SELECT 'blue', * FROM (SELECT DISTINCT * FROM stops) WHERE blue
    UNION ALL SELECT 'green', * FROM (SELECT DISTINCT * FROM stops) WHERE green
)
SELECT line, stop_id, direction_id, station_id, station_name, "order" FROM line_stops
