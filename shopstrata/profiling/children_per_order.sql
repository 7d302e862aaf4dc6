WITH $current_rows,
sizes(child_table, child_count) AS (
    SELECT 'order_items', count(order_item_id)
    FROM current_orders LEFT JOIN current_items USING (order_id) GROUP BY order_id
    UNION ALL SELECT 'order_payments', count(payment_sequential)
    FROM current_orders LEFT JOIN current_payments USING (order_id) GROUP BY order_id
    UNION ALL SELECT 'reviews', count(review_id)
    FROM current_orders LEFT JOIN current_reviews USING (order_id) GROUP BY order_id
)
SELECT child_table, child_count, count(*) AS order_count, count(*) / (SELECT count(*) FROM current_orders) AS share
FROM sizes GROUP BY child_table, child_count
