-- Trains seen broken down: broken sightings, first and last broken, last seen.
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
broken AS (
    SELECT DISTINCT line, train_id, station_id, direction, key_ms FROM arrivals
    WHERE key_ms IS NOT NULL AND train_status = 'broken_down'
), seen AS (
    SELECT line, train_id, max(key_ms) AS last_ms FROM arrivals WHERE key_ms IS NOT NULL GROUP BY ALL
)
SELECT b.line, b.train_id, count(*) AS broken_sightings, make_timestamp(min(b.key_ms) * 1000) AS first_broken,
       make_timestamp(max(b.key_ms) * 1000) AS last_broken, make_timestamp(any_value(s.last_ms) * 1000) AS last_seen
FROM broken b LEFT JOIN seen s ON s.line IS NOT DISTINCT FROM b.line AND s.train_id IS NOT DISTINCT FROM b.train_id
GROUP BY b.line, b.train_id
