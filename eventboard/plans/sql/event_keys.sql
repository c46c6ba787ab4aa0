-- Each message's key time, its broker time in milliseconds and the lag.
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
SELECT topic, kafka_partition, kafka_offset, key_ms, make_timestamp(key_ms * 1000) AS key_ts,
       CAST(round_even(epoch_us(kafka_ts) / 1000.0, 0) AS BIGINT) AS kafka_ms,
       CAST(round_even(epoch_us(kafka_ts) / 1000.0, 0) AS BIGINT) - key_ms AS lag_ms
FROM keyed
