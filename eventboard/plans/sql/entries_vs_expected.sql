-- Actual hourly entries per line and station against the summed five-minute estimate for 2026-03-02 to 2026-03-09.
WITH stations AS (
    SELECT line, station_id, station_name, "order" FROM (
        SELECT *, row_number() OVER (PARTITION BY line, station_id
                                     ORDER BY stop_id DESC, station_name DESC NULLS LAST, "order" DESC NULLS LAST) AS rn
        FROM (SELECT *, CASE WHEN red THEN 'red' WHEN blue THEN 'blue' WHEN green THEN 'green' END AS line FROM stops)
        WHERE line IS NOT NULL) WHERE rn = 1
),
seed AS (
    SELECT station_id, CASE WHEN count(*) = 1 THEN any_value(avg_weekday_rides) END AS wd,
           CASE WHEN count(*) = 1 THEN any_value(avg_saturday_rides) END AS sat,
           CASE WHEN count(*) = 1 THEN any_value(avg_sunday_holiday_rides) END AS sun
    FROM (SELECT DISTINCT * FROM ridership_seed) GROUP BY station_id
),
curve AS (
    SELECT hour, CASE WHEN count(*) = 1 THEN any_value(ridership_ratio) END AS ratio
    FROM (SELECT DISTINCT * FROM ridership_curve) WHERE hour BETWEEN 0 AND 23 GROUP BY hour
),
grid AS (
    SELECT s.line, s.station_id, g.step_start FROM stations s,
           (SELECT unnest(generate_series(TIMESTAMP '2026-03-02 00:00:00', TIMESTAMP '2026-03-08 23:55:00',
                                          INTERVAL 5 MINUTE)) AS step_start) g
), expected AS (
    SELECT g.line, g.station_id, g.step_start,
           CASE WHEN floor(round_even(CASE isodow(g.step_start) WHEN 6 THEN seed.sat WHEN 7 THEN seed.sun ELSE seed.wd END, 0)
                           * curve.ratio / 12) IS NOT NULL
                THEN CAST(greatest(0, floor(round_even(CASE isodow(g.step_start) WHEN 6 THEN seed.sat WHEN 7 THEN seed.sun
                                                         ELSE seed.wd END, 0) * curve.ratio / 12)) AS INTEGER) END AS expected_entries
    FROM grid g LEFT JOIN seed USING (station_id) LEFT JOIN curve ON curve.hour = hour(g.step_start)
),
msg AS (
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
readings AS (
    SELECT DISTINCT station_id, station_name, line, entries, key_ms FROM turnstiles WHERE key_ms IS NOT NULL
),
hourly_expected AS (
    SELECT line, station_id, date_trunc('hour', step_start) AS hour_start,
           CASE WHEN count(expected_entries) = count(*) THEN CAST(sum(expected_entries) AS BIGINT) END AS expected
    FROM expected GROUP BY ALL
), actual AS (
    SELECT line, station_id, date_trunc('hour', make_timestamp(key_ms * 1000)) AS hour_start, sum(entries) AS actual
    FROM readings
    WHERE make_timestamp(key_ms * 1000) >= TIMESTAMP '2026-03-02' AND make_timestamp(key_ms * 1000) < TIMESTAMP '2026-03-09'
    GROUP BY ALL
)
SELECT e.line, e.station_id, e.hour_start, e.expected, CAST(coalesce(a.actual, 0) AS BIGINT) AS actual,
       CASE WHEN e.expected <> 0 THEN coalesce(a.actual, 0) / e.expected END AS ratio
FROM hourly_expected e LEFT JOIN actual a
  ON a.line = e.line AND a.station_id = e.station_id AND a.hour_start = e.hour_start
