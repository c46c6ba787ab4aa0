-- Station ids on two or more lines with their sorted lines and names.
WITH stations AS (
    SELECT line, station_id, station_name, "order" FROM (
        SELECT *, row_number() OVER (PARTITION BY line, station_id
                                     ORDER BY stop_id DESC, station_name DESC NULLS LAST, "order" DESC NULLS LAST) AS rn
        FROM (SELECT *, CASE WHEN red THEN 'red' WHEN blue THEN 'blue' WHEN green THEN 'green' END AS line FROM stops)
        WHERE line IS NOT NULL) WHERE rn = 1
)
SELECT station_id, list_sort(list(DISTINCT line)) AS lines, list_sort(list(DISTINCT station_name)) AS names
FROM stations GROUP BY station_id HAVING count(DISTINCT line) >= 2
