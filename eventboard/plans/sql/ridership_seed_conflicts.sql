-- Seed station ids on several rows and curve hours outside 0-23 or repeated.
SELECT 'seed_repeat' AS kind, CAST(station_id AS VARCHAR) AS subject, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM ridership_seed d WHERE d.station_id = s.station_id)) AS distinct_rows
FROM ridership_seed s GROUP BY station_id HAVING count(*) >= 2
UNION ALL
SELECT 'curve_hour', CAST(hour AS VARCHAR), count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM ridership_curve d WHERE d.hour = c.hour))
FROM ridership_curve c GROUP BY hour HAVING count(*) >= 2 OR hour NOT BETWEEN 0 AND 23
