-- Messages per original crime type (exact text, null a group) with tie-sharing rank.
WITH msg AS (
    SELECT DISTINCT topic, kafka_partition, kafka_offset, value FROM call_log
), obj AS (
    SELECT CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS v FROM msg
), typed AS (
    SELECT json_extract_string(v, '$.original_crime_type_name') AS original_crime_type_name FROM obj
), counts AS (
    SELECT original_crime_type_name, count(*) AS count FROM typed GROUP BY ALL
)
SELECT original_crime_type_name, count,
       CAST(rank() OVER (ORDER BY count DESC) AS INTEGER) AS rank
FROM counts
