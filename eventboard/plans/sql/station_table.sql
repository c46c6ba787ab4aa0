-- One row per (line, station_id): name and order of the largest stop_id, ties to larger (name, order).
WITH lined AS (
    SELECT *, CASE WHEN red THEN 'red' WHEN blue THEN 'blue' WHEN green THEN 'green' END AS line FROM stops
), ranked AS (
    SELECT line, station_id, station_name, "order",
           row_number() OVER (PARTITION BY line, station_id
                              ORDER BY stop_id DESC, station_name DESC NULLS LAST, "order" DESC NULLS LAST) AS rn
    FROM lined WHERE line IS NOT NULL
)
SELECT line, station_id, station_name, "order" FROM ranked WHERE rn = 1
