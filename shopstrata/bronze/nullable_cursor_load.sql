WITH schedule(load_id, moment) AS (VALUES (1, TIMESTAMP '2019-01-15'), (2, '2019-02-01'), (3, 'infinity')),
held AS (
    SELECT DISTINCT ON (load_id, order_id) load_id, order_id, order_approved_at AS mark
    FROM schedule JOIN shop_orders ON committed_at <= moment
    ORDER BY updated_at DESC
),
reach AS (
    SELECT *, mark >= coalesce((SELECT max(mark) FROM held e WHERE e.load_id < h.load_id), mark) AS in_reach
    FROM held h
),
classified AS (
    SELECT load_id,
           CASE WHEN mark IS NULL THEN 'null'
                WHEN load_id > min(load_id) FILTER (in_reach) OVER (PARTITION BY order_id, mark) THEN 'known'
                WHEN in_reach THEN 'new' ELSE 'behind' END AS class
    FROM reach
)
SELECT load_id::BIGINT AS load_id, count(class) AS source_rows,
       count(*) FILTER (class = 'null') AS rows_null_cursor, count(*) FILTER (class = 'known') AS rows_known,
       count(*) FILTER (class = 'behind') AS rows_behind, count(*) FILTER (class = 'new') AS rows_new,
       (SELECT max(mark) FROM held WHERE held.load_id <= schedule.load_id) AS cursor_to
FROM schedule LEFT JOIN classified USING (load_id)
GROUP BY schedule.load_id
