WITH $three_loads,
versions AS (
    SELECT DISTINCT order_id, updated_at, order_status, committed_at, 'shop_orders' AS table_name,
           json_array(order_id)::VARCHAR AS row_key,
           updated_at = max(updated_at) OVER (PARTITION BY order_id) AS is_current
    FROM shop_orders
),
seen AS (SELECT DISTINCT table_name, row_key, updated_at, 'late_commit' AS reason FROM held)
SELECT order_id, updated_at, order_status, committed_at, coalesce(reason, 'overwritten') AS reason, is_current
FROM versions
LEFT JOIN seen USING (table_name, row_key, updated_at)
ANTI JOIN bronze USING (table_name, row_key, updated_at)
