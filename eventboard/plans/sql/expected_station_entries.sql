-- Expected entries per station and five-minute step of 2026-03-02 to 2026-03-09.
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
)
SELECT line, station_id, step_start, expected_entries FROM expected
