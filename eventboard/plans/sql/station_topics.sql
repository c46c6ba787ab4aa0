-- Arrival topic of every distinct (stop_id, station_name).
WITH names AS (SELECT DISTINCT stop_id, station_name FROM stops)
SELECT stop_id, station_name,
       'transit.station.arrivals.' || replace(replace(replace(replace(lower(station_name), '/', '_and_'), ' ', '_'), '-', '_'), '''', '') AS topic
FROM names
