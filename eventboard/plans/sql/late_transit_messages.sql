-- Messages reaching the broker over a minute after their key time.
WITH msg AS (
    SELECT DISTINCT topic, kafka_partition, kafka_offset, kafka_ts, key, value,
           CASE WHEN json_valid(key) THEN key END AS k,
           CASE WHEN json_valid(value) THEN value END AS v
    FROM transit_log
), keyed AS (
    SELECT *, CASE WHEN json_type(k) = 'OBJECT' AND json_type(k, '$.timestamp') IN ('UBIGINT', 'BIGINT')
                   THEN CAST(json_extract(k, '$.timestamp') AS BIGINT) END AS key_ms
    FROM msg
)
SELECT topic, kafka_partition, kafka_offset, key_ms, kafka_ts, (epoch_us(kafka_ts) - key_ms * 1000) / 1e6 AS delay_seconds
FROM keyed WHERE key_ms IS NOT NULL AND (epoch_us(kafka_ts) - key_ms * 1000) / 1e6 > 60
