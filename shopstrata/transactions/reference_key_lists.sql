WITH $current_rows
SELECT 'customers' AS table_name, customer_id AS key_value, count(order_id) AS used_by
FROM current_customers LEFT JOIN current_orders USING (customer_id) GROUP BY ALL
UNION ALL
SELECT 'products', product_id, count(order_id)
FROM current_products LEFT JOIN current_items USING (product_id) GROUP BY ALL
UNION ALL
SELECT 'sellers', seller_id, count(order_id) FROM current_sellers LEFT JOIN current_items USING (seller_id) GROUP BY ALL
