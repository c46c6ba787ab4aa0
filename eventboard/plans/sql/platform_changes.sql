-- Each readable arrival as a phase-0 clear of the platform left and a phase-1 set.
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
writes AS (
    SELECT key_ms, topic, kafka_partition, kafka_offset, 0 AS phase, line, prev_station_id AS station_id,
           CASE WHEN prev_direction = 'a' THEN 'a' ELSE 'b' END AS platform,
           CAST(NULL AS VARCHAR) AS train_id, CAST(NULL AS VARCHAR) AS train_status
    FROM arrivals WHERE prev_station_id IS NOT NULL AND prev_direction IS NOT NULL
    UNION ALL
    SELECT key_ms, topic, kafka_partition, kafka_offset, 1, line, station_id,
           CASE WHEN direction = 'a' THEN 'a' ELSE 'b' END, train_id, train_status
    FROM arrivals
)
SELECT key_ms, topic, kafka_partition, kafka_offset, phase, line, station_id, platform, train_id, train_status FROM writes
