-- Rows breaking the stop table's key, not-null and length constraints.
WITH keyed AS (SELECT *, count(*) OVER (PARTITION BY stop_id) AS n FROM stops)
SELECT stop_id, 'duplicate_key' AS rule, 'stop_id' AS "column" FROM keyed WHERE n > 1
UNION ALL SELECT stop_id, 'null', 'stop_id' FROM keyed WHERE stop_id IS NULL
UNION ALL SELECT stop_id, 'null', 'direction_id' FROM keyed WHERE direction_id IS NULL
UNION ALL SELECT stop_id, 'null', 'stop_name' FROM keyed WHERE stop_name IS NULL
UNION ALL SELECT stop_id, 'null', 'station_name' FROM keyed WHERE station_name IS NULL
UNION ALL SELECT stop_id, 'null', 'station_descriptive_name' FROM keyed WHERE station_descriptive_name IS NULL
UNION ALL SELECT stop_id, 'null', 'station_id' FROM keyed WHERE station_id IS NULL
UNION ALL SELECT stop_id, 'null', 'red' FROM keyed WHERE red IS NULL
UNION ALL SELECT stop_id, 'null', 'blue' FROM keyed WHERE blue IS NULL
UNION ALL SELECT stop_id, 'null', 'green' FROM keyed WHERE green IS NULL
UNION ALL SELECT stop_id, 'too_long', 'direction_id' FROM keyed WHERE length(direction_id) > 1
UNION ALL SELECT stop_id, 'too_long', 'stop_name' FROM keyed WHERE length(stop_name) > 70
UNION ALL SELECT stop_id, 'too_long', 'station_name' FROM keyed WHERE length(station_name) > 70
UNION ALL SELECT stop_id, 'too_long', 'station_descriptive_name' FROM keyed WHERE length(station_descriptive_name) > 200
