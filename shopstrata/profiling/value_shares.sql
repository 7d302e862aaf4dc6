WITH $current_rows,
classes(dimension, class_value) AS (
    SELECT 'order_status', order_status FROM current_orders
    UNION ALL SELECT 'payment_type', payment_type FROM current_payments
    UNION ALL SELECT 'review_score', coalesce(review_score::VARCHAR, 'missing') FROM current_reviews
    UNION ALL SELECT 'customer_state', customer_state FROM current_customers
    UNION ALL SELECT 'reviewed', if(order_id IN (SELECT order_id FROM reviews), 'yes', 'no')
              FROM current_orders WHERE order_status = 'delivered'
)
SELECT dimension, class_value, count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY dimension) AS share
FROM classes GROUP BY dimension, class_value
