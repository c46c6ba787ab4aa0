-- Every distinct call message with the description of its disposition code (exact match).
WITH msg AS (
    SELECT DISTINCT topic, kafka_partition, kafka_offset, value FROM call_log
), obj AS (
    SELECT CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS v FROM msg
), calls AS (
    SELECT json_extract_string(v, '$.original_crime_type_name') AS original_crime_type_name,
           json_extract_string(v, '$.disposition') AS disposition,
           CASE WHEN regexp_full_match(json_extract_string(v, '$.call_date_time'),
                                       '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}')
                THEN try_strptime(json_extract_string(v, '$.call_date_time'), '%Y-%m-%dT%H:%M:%S.%g') END AS call_date_time
    FROM obj
)
SELECT c.call_date_time, c.original_crime_type_name, r.description
FROM calls c LEFT JOIN radio_codes r ON c.disposition = r.disposition_code
