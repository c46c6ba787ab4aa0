-- Position and neighbours of each station along its line.
WITH stations AS (
    SELECT line, station_id, station_name, "order" FROM (
        SELECT *, row_number() OVER (PARTITION BY line, station_id
                                     ORDER BY stop_id DESC, station_name DESC NULLS LAST, "order" DESC NULLS LAST) AS rn
        FROM (SELECT *, CASE WHEN red THEN 'red' WHEN blue THEN 'blue' WHEN green THEN 'green' END AS line FROM stops)
        WHERE line IS NOT NULL) WHERE rn = 1
)
SELECT line, station_id, CAST(row_number() OVER w - 1 AS INTEGER) AS position,
       lag(station_id) OVER w AS station_a, lead(station_id) OVER w AS station_b
FROM stations WINDOW w AS (PARTITION BY line ORDER BY "order" NULLS FIRST, station_id)
