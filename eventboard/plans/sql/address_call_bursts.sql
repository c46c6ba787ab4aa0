-- Address-hours with at least five distinct calls and their sorted types.
WITH msg AS (
    SELECT DISTINCT topic, kafka_partition, kafka_offset, kafka_ts, value,
           CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS v
    FROM call_log
),
decoded AS (
    SELECT topic, kafka_partition, kafka_offset, kafka_ts, value, v,
           json_extract_string(v, '$.crime_id') AS crime_id,
           json_extract_string(v, '$.original_crime_type_name') AS original_crime_type_name,
           CASE WHEN regexp_full_match(json_extract_string(v, '$.report_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(json_extract_string(v, '$.report_date'), '%Y-%m-%dT%H:%M:%S.%g') END AS report_date,
           CASE WHEN regexp_full_match(json_extract_string(v, '$.call_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(json_extract_string(v, '$.call_date'), '%Y-%m-%dT%H:%M:%S.%g') END AS call_date,
           CASE WHEN regexp_full_match(json_extract_string(v, '$.offense_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(json_extract_string(v, '$.offense_date'), '%Y-%m-%dT%H:%M:%S.%g') END AS offense_date,
           json_extract_string(v, '$.call_time') AS call_time,
           CASE WHEN regexp_full_match(json_extract_string(v, '$.call_date_time'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(json_extract_string(v, '$.call_date_time'), '%Y-%m-%dT%H:%M:%S.%g') END AS call_date_time,
           json_extract_string(v, '$.disposition') AS disposition,
           json_extract_string(v, '$.address') AS address,
           json_extract_string(v, '$.city') AS city,
           json_extract_string(v, '$.state') AS state,
           json_extract_string(v, '$.agency_id') AS agency_id,
           json_extract_string(v, '$.address_type') AS address_type,
           json_extract_string(v, '$.common_location') AS common_location
    FROM msg
),
calls AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY crime_id ORDER BY kafka_ts, kafka_partition, kafka_offset, topic) AS rn
        FROM decoded WHERE crime_id IS NOT NULL) WHERE rn = 1
)
SELECT address, date_trunc('hour', call_date_time) AS hour_start, count(*) AS calls,
       list_sort(list(DISTINCT original_crime_type_name) FILTER (WHERE original_crime_type_name IS NOT NULL)) AS types
FROM calls WHERE address IS NOT NULL AND call_date_time IS NOT NULL GROUP BY ALL HAVING count(*) >= 5
