-- Running times between consecutive distinct stations of each train.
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
),
sightings AS (
    SELECT DISTINCT line, train_id, station_id, direction, key_ms FROM arrivals WHERE key_ms IS NOT NULL
),
runs AS (
    SELECT line, station_id AS to_station_id,
           lag(station_id) OVER w AS from_station_id, (key_ms - lag(key_ms) OVER w) / 1000.0 AS secs
    FROM sightings WHERE line IS NOT NULL AND train_id IS NOT NULL
    WINDOW w AS (PARTITION BY line, train_id ORDER BY key_ms, station_id, direction)
)
SELECT line, from_station_id, to_station_id, count(*) AS runs, avg(secs) AS avg_run_s, max(secs) AS max_run_s
FROM runs WHERE from_station_id IS NOT NULL AND from_station_id <> to_station_id GROUP BY ALL
