WITH uses(child_table, column_name, parent_key, child_key, committed_at) AS (
    SELECT 'shop_orders', 'customer_id', customer_id, json_array(order_id), committed_at FROM shop_orders
    UNION ALL SELECT 'order_items', unnest(['order_id', 'product_id', 'seller_id']),
                     unnest([order_id, product_id, seller_id]), json_array(order_id, order_item_id), committed_at
              FROM order_items
    UNION ALL SELECT 'order_payments', 'order_id', order_id, json_array(payment_sequential), committed_at
              FROM order_payments
    UNION ALL SELECT 'reviews', 'order_id', order_id, json_array(review_id), committed_at FROM reviews
),
parents(column_name, parent_key, arrived) AS (
    SELECT 'customer_id', customer_id, min(committed_at) FROM customers GROUP BY ALL
    UNION ALL SELECT 'product_id', product_id, min(committed_at) FROM products GROUP BY ALL
    UNION ALL SELECT 'seller_id', seller_id, min(committed_at) FROM sellers GROUP BY ALL
    UNION ALL SELECT 'order_id', order_id, min(committed_at) FROM shop_orders GROUP BY ALL
),
referred AS (
    SELECT child_table, column_name, parent_key, min(committed_at) AS first_use, count(DISTINCT child_key) AS child_keys
    FROM uses WHERE parent_key IS NOT NULL GROUP BY ALL
)
SELECT child_table, column_name, parent_key,
       first_use::DATE + (first_use::TIME > TIME '01:00:00')::INT AS referred_day,
       arrived::DATE + (arrived::TIME > TIME '00:00:00')::INT AS resolved_day,
       if(arrived IS NULL, 'orphan', 'pending') AS verdict, child_keys
FROM referred LEFT JOIN parents USING (column_name, parent_key)
WHERE arrived IS NULL OR resolved_day > referred_day
