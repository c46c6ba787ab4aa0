-- Ids spelled several ways and names shared by several ids, per line.
WITH line_stops AS (
    SELECT 'red' AS line, * FROM (SELECT DISTINCT * FROM stops) WHERE red
    UNION ALL SELECT 'blue', * FROM (SELECT DISTINCT * FROM stops) WHERE blue
    UNION ALL SELECT 'green', * FROM (SELECT DISTINCT * FROM stops) WHERE green
)
SELECT 'id_spellings' AS kind, line, CAST(station_id AS VARCHAR) AS subject, list_sort(list(DISTINCT station_name)) AS variants
FROM line_stops WHERE station_name IS NOT NULL GROUP BY line, station_id HAVING count(DISTINCT station_name) >= 2
UNION ALL
SELECT 'shared_name', line, station_name, list_sort(list(DISTINCT CAST(station_id AS VARCHAR)))
FROM line_stops WHERE station_name IS NOT NULL GROUP BY line, station_name HAVING count(DISTINCT station_id) >= 2
