-- Unbroken runs of each train's sightings in one direction, at known stations.
WITH msg AS (
    SELECT DISTINCT topic, kafka_partition, kafka_offset, kafka_ts, key, value,
           CASE WHEN json_valid(key) THEN key END AS k,
           CASE WHEN json_valid(value) THEN value END AS v
    FROM transit_log
), keyed AS (
    SELECT *, CASE WHEN json_type(k) = 'OBJECT' AND json_type(k, '$.timestamp') IN ('UBIGINT', 'BIGINT')
                   THEN CAST(json_extract(k, '$.timestamp') AS BIGINT) END AS key_ms
    FROM msg
),
arrivals AS (
    SELECT topic, kafka_partition, kafka_offset, kafka_ts, key_ms,
           CAST(json_extract(v, '$.station_id') AS BIGINT) AS station_id,
           json_extract_string(v, '$.train_id') AS train_id,
           json_extract_string(v, '$.direction') AS direction,
           json_extract_string(v, '$.line') AS line,
           json_extract_string(v, '$.train_status') AS train_status,
           CAST(json_extract(v, '$.prev_station_id') AS BIGINT) AS prev_station_id,
           json_extract_string(v, '$.prev_direction') AS prev_direction
    FROM keyed
    WHERE starts_with(topic, 'transit.station.arrivals.') AND json_type(v) = 'OBJECT'
      AND coalesce(json_type(v, '$.station_id') IN ('NULL', 'UBIGINT', 'BIGINT'), true)
      AND coalesce(json_type(v, '$.train_id') IN ('NULL', 'VARCHAR'), true)
      AND coalesce(json_type(v, '$.direction') IN ('NULL', 'VARCHAR'), true)
      AND coalesce(json_type(v, '$.line') IN ('NULL', 'VARCHAR'), true)
      AND coalesce(json_type(v, '$.train_status') IN ('NULL', 'VARCHAR'), true)
      AND coalesce(json_type(v, '$.prev_station_id') IN ('NULL', 'UBIGINT', 'BIGINT'), true)
      AND coalesce(json_type(v, '$.prev_direction') IN ('NULL', 'VARCHAR'), true)
), seen AS (
    SELECT DISTINCT line, train_id, station_id, direction, key_ms FROM arrivals WHERE key_ms IS NOT NULL AND train_id IS NOT NULL
), known AS (
    SELECT DISTINCT CASE WHEN red THEN 'red' WHEN blue THEN 'blue' WHEN green THEN 'green' END AS line, station_id FROM stops
), turns AS (
    SELECT s.*, CASE WHEN lag(direction) OVER w IS DISTINCT FROM direction THEN 1 ELSE 0 END AS opens
    FROM seen s SEMI JOIN known k ON s.line = k.line AND s.station_id = k.station_id
    WHERE direction IN ('a', 'b')
    WINDOW w AS (PARTITION BY s.line, train_id ORDER BY key_ms, s.station_id, direction)
), numbered AS (
    SELECT *, CAST(sum(opens) OVER (PARTITION BY line, train_id ORDER BY key_ms, station_id, direction ROWS UNBOUNDED PRECEDING) AS BIGINT) AS trip_no
    FROM turns
)
SELECT line, train_id, trip_no, any_value(direction) AS direction,
       arg_min(station_id, (key_ms, station_id)) AS from_station_id, arg_max(station_id, (key_ms, station_id)) AS to_station_id,
       make_timestamp(min(key_ms) * 1000) AS started_at, make_timestamp(max(key_ms) * 1000) AS ended_at,
       count(*) AS stops, (max(key_ms) - min(key_ms)) / 1000.0 AS duration_s
FROM numbered GROUP BY line, train_id, trip_no
