WITH $current_rows
SELECT order_id, customer_id, order_status, updated_at
FROM current_orders WHERE order_status = 'shipped'
ORDER BY md5('0:' || order_id), order_id LIMIT 5
