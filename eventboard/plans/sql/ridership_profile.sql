-- Each station's rides by day type, rounded half to even; null without one agreeing seed row.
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
)
SELECT s.line, s.station_id, CAST(round_even(wd, 0) AS INTEGER) AS weekday_rides,
       CAST(round_even(sat, 0) AS INTEGER) AS saturday_rides, CAST(round_even(sun, 0) AS INTEGER) AS sunday_rides
FROM stations s LEFT JOIN seed USING (station_id)
