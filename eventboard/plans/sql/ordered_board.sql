-- The status board with order and display position.
WITH msg AS (
    SELECT DISTINCT topic, kafka_partition, kafka_offset, kafka_ts, key, value,
           CASE WHEN json_valid(key) THEN key END AS k,
           CASE WHEN json_valid(value) THEN value END AS v
    FROM transit_log
), keyed AS (
    SELECT *, CASE WHEN json_type(k) = 'OBJECT' AND json_type(k, '$.timestamp') IN ('UBIGINT', 'BIGINT')
                   THEN CAST(json_extract(k, '$.timestamp') AS BIGINT) END AS key_ms
    FROM msg
),
arrivals AS (
    SELECT topic, kafka_partition, kafka_offset, kafka_ts, key_ms,
           CAST(json_extract(v, '$.station_id') AS BIGINT) AS station_id,
           json_extract_string(v, '$.train_id') AS train_id,
           json_extract_string(v, '$.direction') AS direction,
           json_extract_string(v, '$.line') AS line,
           json_extract_string(v, '$.train_status') AS train_status,
           CAST(json_extract(v, '$.prev_station_id') AS BIGINT) AS prev_station_id,
           json_extract_string(v, '$.prev_direction') AS prev_direction
    FROM keyed
    WHERE starts_with(topic, 'transit.station.arrivals.') AND json_type(v) = 'OBJECT'
      AND coalesce(json_type(v, '$.station_id') IN ('NULL', 'UBIGINT', 'BIGINT'), true)
      AND coalesce(json_type(v, '$.train_id') IN ('NULL', 'VARCHAR'), true)
      AND coalesce(json_type(v, '$.direction') IN ('NULL', 'VARCHAR'), true)
      AND coalesce(json_type(v, '$.line') IN ('NULL', 'VARCHAR'), true)
      AND coalesce(json_type(v, '$.train_status') IN ('NULL', 'VARCHAR'), true)
      AND coalesce(json_type(v, '$.prev_station_id') IN ('NULL', 'UBIGINT', 'BIGINT'), true)
      AND coalesce(json_type(v, '$.prev_direction') IN ('NULL', 'VARCHAR'), true)
),
stations AS (
    SELECT line, station_id, station_name, "order" FROM (
        SELECT *, row_number() OVER (PARTITION BY line, station_id
                                     ORDER BY stop_id DESC, station_name DESC NULLS LAST, "order" DESC NULLS LAST) AS rn
        FROM (SELECT *, CASE WHEN red THEN 'red' WHEN blue THEN 'blue' WHEN green THEN 'green' END AS line FROM stops)
        WHERE line IS NOT NULL) WHERE rn = 1
),
writes AS (
    SELECT key_ms, topic, kafka_partition, kafka_offset, 0 AS phase, line, prev_station_id AS station_id,
           CASE WHEN prev_direction = 'a' THEN 'a' ELSE 'b' END AS platform,
           CAST(NULL AS VARCHAR) AS train_id, CAST(NULL AS VARCHAR) AS train_status
    FROM arrivals WHERE prev_station_id IS NOT NULL AND prev_direction IS NOT NULL
    UNION ALL
    SELECT key_ms, topic, kafka_partition, kafka_offset, 1, line, station_id,
           CASE WHEN direction = 'a' THEN 'a' ELSE 'b' END, train_id, train_status
    FROM arrivals
),
last_write AS (
    SELECT w.line, w.station_id, w.platform, w.train_id,
           row_number() OVER (PARTITION BY w.line, w.station_id, w.platform
                              ORDER BY w.key_ms DESC NULLS LAST, w.topic DESC, w.kafka_partition DESC,
                                       w.kafka_offset DESC, w.phase DESC) AS rn
    FROM writes w SEMI JOIN stations s ON s.line = w.line AND s.station_id = w.station_id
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
totals AS (
    SELECT station_id, count(*) AS reading_count, coalesce(sum(entries), 0) AS total_entries FROM turnstiles GROUP BY 1
), board AS (
    SELECT s.line, s.station_id, s.station_name, s."order",
           coalesce(max(CASE WHEN l.platform = 'a' THEN l.train_id END), '---') AS train_a,
           coalesce(max(CASE WHEN l.platform = 'b' THEN l.train_id END), '---') AS train_b,
           CAST(coalesce(any_value(t.reading_count), 0) AS BIGINT) AS reading_count,
           CAST(coalesce(any_value(t.total_entries), 0) AS BIGINT) AS total_entries
    FROM stations s
    LEFT JOIN last_write l ON l.line = s.line AND l.station_id = s.station_id AND l.rn = 1
    LEFT JOIN totals t ON t.station_id = s.station_id
    GROUP BY s.line, s.station_id, s.station_name, s."order"
)
SELECT line, station_id, station_name, train_a, train_b, reading_count, total_entries, "order",
       CAST(row_number() OVER (ORDER BY line, "order" NULLS LAST, station_id) AS INTEGER) AS position
FROM board
