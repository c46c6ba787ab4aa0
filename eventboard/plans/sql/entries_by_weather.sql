-- Distinct readings and entries by the weather status in force at each reading.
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
turnstiles AS (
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
weather AS (
    SELECT topic, kafka_partition, kafka_offset, kafka_ts, key_ms,
           CAST(json_extract(v, '$.temperature') AS DOUBLE) AS temperature,
           json_extract_string(v, '$.status') AS status
    FROM keyed
    WHERE topic = 'transit.weather.v1' AND json_type(v) = 'OBJECT'
      AND coalesce(json_type(v, '$.temperature') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE'), true)
      AND coalesce(json_type(v, '$.status') IN ('NULL', 'VARCHAR'), true)
),
readings AS (
    SELECT DISTINCT station_id, station_name, line, entries, key_ms FROM turnstiles WHERE key_ms IS NOT NULL
),
tagged AS (
    SELECT r.*, (SELECT struct_pack(s := w.status) FROM weather w
                 WHERE w.key_ms IS NOT NULL AND w.key_ms <= r.key_ms
                 ORDER BY w.key_ms DESC, w.topic DESC, w.kafka_partition DESC, w.kafka_offset DESC LIMIT 1) AS w
    FROM readings r
)
SELECT CASE WHEN w IS NULL THEN 'sunny' ELSE w.s END AS status, count(*) AS readings,
       CAST(coalesce(sum(entries), 0) AS BIGINT) AS entries
FROM tagged GROUP BY 1
