-- Waits from each turnstile reading to the next train at its station, weighted by riders.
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
), turnstiles AS (
    SELECT topic, kafka_partition, kafka_offset, kafka_ts, key_ms,
           CAST(json_extract(v, '$.station_id') AS BIGINT) AS station_id,
           json_extract_string(v, '$.station_name') AS station_name,
           json_extract_string(v, '$.line') AS line,
           CAST(json_extract(v, '$.entries') AS BIGINT) AS entries
    FROM keyed
    WHERE topic = 'transit.turnstiles' AND json_type(v) = 'OBJECT'
      AND coalesce(json_type(v, '$.station_id') IN ('NULL', 'UBIGINT', 'BIGINT'), true)
      AND coalesce(json_type(v, '$.station_name') IN ('NULL', 'VARCHAR'), true)
      AND coalesce(json_type(v, '$.line') IN ('NULL', 'VARCHAR'), true)
      AND coalesce(json_type(v, '$.entries') IN ('NULL', 'UBIGINT', 'BIGINT'), true)
),
readings AS (
    SELECT DISTINCT station_id, station_name, line, entries, key_ms FROM turnstiles WHERE key_ms IS NOT NULL
), seen AS (
    SELECT DISTINCT line, train_id, station_id, direction, key_ms FROM arrivals WHERE key_ms IS NOT NULL AND train_id IS NOT NULL
), trains AS (
    SELECT line, station_id, key_ms, min((coalesce(train_id, ''), direction IS NOT NULL, coalesce(direction, ''))) AS train
    FROM seen WHERE line IS NOT NULL AND station_id IS NOT NULL GROUP BY ALL
), riders AS (
    SELECT r.line, r.station_id, r.key_ms, r.entries, t.key_ms AS next_ms, t.train[1] AS train_id,
           CASE WHEN t.train[2] THEN t.train[3] END AS direction
    FROM (SELECT * FROM readings WHERE line IS NOT NULL AND station_id IS NOT NULL AND entries > 0) r
    ASOF LEFT JOIN trains t ON r.line = t.line AND r.station_id = t.station_id AND r.key_ms <= t.key_ms
)
SELECT line, station_id, CAST(extract(hour FROM make_timestamp(key_ms * 1000)) AS INTEGER) AS hour,
       CAST(sum(entries) AS BIGINT) AS riders,
       CAST(coalesce(sum(entries) FILTER (next_ms IS NULL), 0) AS BIGINT) AS unserved,
       sum((next_ms - key_ms) * entries) / sum(entries) FILTER (next_ms IS NOT NULL) / 1000.0 AS avg_wait_s,
       CAST(coalesce(sum(entries) FILTER (next_ms - key_ms > 600000), 0) AS BIGINT) AS long_waits
FROM riders GROUP BY ALL
