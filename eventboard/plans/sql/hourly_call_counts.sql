-- Distinct calls (earliest delivery per crime_id) per UTC hour of call time and type.
WITH obj AS (
    SELECT kafka_ts, kafka_partition, kafka_offset, topic, value
    FROM call_log WHERE json_valid(value) AND json_type(value) = 'OBJECT'
), calls AS (
    SELECT json_extract_string(value, '$.crime_id') AS crime_id,
           json_extract_string(value, '$.original_crime_type_name') AS original_crime_type_name,
           CASE WHEN regexp_full_match(json_extract_string(value, '$.call_date_time'),
                                       '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}')
                THEN try_strptime(json_extract_string(value, '$.call_date_time'), '%Y-%m-%dT%H:%M:%S.%g') END AS call_date_time,
           row_number() OVER (PARTITION BY json_extract_string(value, '$.crime_id')
                              ORDER BY kafka_ts, kafka_partition, kafka_offset, topic) AS rn
    FROM obj
)
SELECT date_trunc('hour', call_date_time) AS hour_start, original_crime_type_name, count(*) AS calls
FROM calls WHERE rn = 1 AND crime_id IS NOT NULL AND call_date_time IS NOT NULL
GROUP BY ALL
