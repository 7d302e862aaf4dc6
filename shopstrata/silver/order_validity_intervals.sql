SELECT order_id, row_number() OVER history AS version_no, order_status, updated_at AS valid_from,
       lead(updated_at) OVER history AS valid_to, lead(updated_at) OVER history IS NULL AS is_current
FROM (SELECT DISTINCT order_id, updated_at, order_status FROM shop_orders)
WINDOW history AS (PARTITION BY order_id ORDER BY updated_at)
