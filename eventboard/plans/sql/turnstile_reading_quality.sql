-- Per station_id over distinct readable turnstile messages: readings, missing and negative entries, name spellings, lines.
WITH msg AS (
    SELECT DISTINCT topic, kafka_partition, kafka_offset, CASE WHEN json_valid(value) THEN value END AS v
    FROM transit_log WHERE topic = 'transit.turnstiles'
), turnstiles AS (
    SELECT CAST(json_extract(v, '$.station_id') AS BIGINT) AS station_id,
           json_extract_string(v, '$.station_name') AS station_name,
           json_extract_string(v, '$.line') AS line,
           CAST(json_extract(v, '$.entries') AS BIGINT) AS entries
    FROM msg
    WHERE v IS NOT NULL AND json_type(v) = 'OBJECT'
      AND coalesce(json_type(v, '$.station_id') IN ('NULL', 'UBIGINT', 'BIGINT'), true)
      AND coalesce(json_type(v, '$.station_name') IN ('NULL', 'VARCHAR'), true)
      AND coalesce(json_type(v, '$.line') IN ('NULL', 'VARCHAR'), true)
      AND coalesce(json_type(v, '$.entries') IN ('NULL', 'UBIGINT', 'BIGINT'), true)
)
SELECT station_id, count(*) AS readings, count(*) FILTER (WHERE entries IS NULL) AS null_entries,
       count(*) FILTER (WHERE entries < 0) AS negative_entries, count(DISTINCT station_name) AS name_variants,
       coalesce(list_sort(list(DISTINCT line) FILTER (WHERE line IS NOT NULL)), []) AS lines
FROM turnstiles GROUP BY station_id
