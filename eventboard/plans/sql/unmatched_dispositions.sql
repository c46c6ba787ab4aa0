-- Dispositions of distinct calls that no radio code matches exactly, with codes equal after trim and lower-case.
WITH msg AS (
    SELECT DISTINCT topic, kafka_partition, kafka_offset, kafka_ts,
           CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS v
    FROM call_log
), calls AS (
    SELECT * FROM (
        SELECT json_extract_string(v, '$.crime_id') AS crime_id, json_extract_string(v, '$.disposition') AS disposition,
               row_number() OVER (PARTITION BY json_extract_string(v, '$.crime_id')
                                  ORDER BY kafka_ts, kafka_partition, kafka_offset, topic) AS rn
        FROM msg WHERE json_extract_string(v, '$.crime_id') IS NOT NULL) WHERE rn = 1
), unmatched AS (
    SELECT disposition, count(*) AS calls FROM calls c
    WHERE disposition IS NOT NULL AND NOT EXISTS (SELECT 1 FROM radio_codes r WHERE r.disposition_code = c.disposition)
    GROUP BY disposition
)
SELECT u.disposition, u.calls,
       coalesce(list_sort(list(DISTINCT r.disposition_code) FILTER (WHERE r.disposition_code IS NOT NULL)), []) AS near_codes
FROM unmatched u LEFT JOIN radio_codes r ON lower(trim(r.disposition_code)) = lower(trim(u.disposition))
GROUP BY u.disposition, u.calls
