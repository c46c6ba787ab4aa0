-- Each station with its station_id's turnstile totals; zero when none.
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
stations AS (
    SELECT line, station_id, station_name, "order" FROM (
        SELECT *, row_number() OVER (PARTITION BY line, station_id
                                     ORDER BY stop_id DESC, station_name DESC NULLS LAST, "order" DESC NULLS LAST) AS rn
        FROM (SELECT *, CASE WHEN red THEN 'red' WHEN blue THEN 'blue' WHEN green THEN 'green' END AS line FROM stops)
        WHERE line IS NOT NULL) WHERE rn = 1
),
totals AS (
    SELECT station_id, count(*) AS reading_count, coalesce(sum(entries), 0) AS total_entries FROM turnstiles GROUP BY 1
)
SELECT s.line, s.station_id, CAST(coalesce(t.reading_count, 0) AS BIGINT) AS reading_count,
       CAST(coalesce(t.total_entries, 0) AS BIGINT) AS total_entries
FROM stations s LEFT JOIN totals t USING (station_id)
