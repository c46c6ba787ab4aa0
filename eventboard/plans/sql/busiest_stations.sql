-- The ten station_ids with the most turnstile entries.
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
per_station AS (
    SELECT station_id, CAST(coalesce(sum(entries), 0) AS BIGINT) AS entries FROM turnstiles
    WHERE station_id IS NOT NULL GROUP BY 1
)
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY entries DESC, station_id) AS INTEGER) AS rank, station_id, entries
    FROM per_station) WHERE rank <= 10
