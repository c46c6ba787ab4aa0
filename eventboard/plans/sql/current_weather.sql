-- The weather reading with the largest seq, or 70.0 / sunny.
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
weather AS (
    SELECT topic, kafka_partition, kafka_offset, kafka_ts, key_ms,
           CAST(json_extract(v, '$.temperature') AS DOUBLE) AS temperature,
           json_extract_string(v, '$.status') AS status
    FROM keyed
    WHERE topic = 'transit.weather.v1' AND json_type(v) = 'OBJECT'
      AND coalesce(json_type(v, '$.temperature') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE'), true)
      AND coalesce(json_type(v, '$.status') IN ('NULL', 'VARCHAR'), true)
),
current AS (
    SELECT temperature, status FROM weather
    ORDER BY key_ms DESC NULLS LAST, topic DESC, kafka_partition DESC, kafka_offset DESC LIMIT 1
), resolved AS (
    SELECT * FROM current
    UNION ALL SELECT 70.0, 'sunny' WHERE NOT EXISTS (SELECT 1 FROM current)
)
SELECT temperature, status FROM resolved
