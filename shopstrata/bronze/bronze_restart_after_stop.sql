WITH schedule(load_id, moment, lookback) AS (
    SELECT *, INTERVAL 0 HOUR FROM (VALUES (1, TIMESTAMP '2019-01-15'), (2, '2019-02-15'), (3, 'infinity'))
),
$replayed_loads
SELECT DISTINCT o.* EXCLUDE (committed_at), load_id::BIGINT AS load_id
FROM shop_orders o
JOIN bronze b ON table_name = 'shop_orders' AND row_key = json_array(order_id)::VARCHAR AND b.updated_at = o.updated_at
