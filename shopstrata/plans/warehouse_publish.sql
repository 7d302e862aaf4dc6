WITH schedule(load_id, moment, lookback) AS (
    SELECT *, INTERVAL 0 HOUR FROM (VALUES (1, TIMESTAMP '2019-02-01'), (2, 'infinity'))
),
$replayed_loads,
reads(read_no, last_load) AS (VALUES (1, 1), (2, 1), (3, 2)),
layers(layer) AS (VALUES ('bronze'), ('silver'))
SELECT read_no, layer, n.table_name,
       CASE layer WHEN 'bronze' THEN count(row_key) ELSE count(DISTINCT row_key) END AS row_count,
       count(DISTINCT row_key) AS key_count, max(updated_at) AS max_updated_at
FROM reads CROSS JOIN layers CROSS JOIN table_names n
LEFT JOIN bronze b ON b.table_name = n.table_name AND b.load_id <= last_load
GROUP BY read_no, layer, n.table_name
