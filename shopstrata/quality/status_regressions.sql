WITH $order_versions
SELECT order_id, updated_at, previous_status, order_status,
       CASE WHEN falls THEN 'backwards'
            WHEN previous_status IN ('canceled', 'unavailable') AND order_status <> previous_status THEN 'left_terminal'
            WHEN previous_status IS NULL AND order_status = 'created' AND order_delivered_customer_date IS NOT NULL
            THEN 'implied' END AS kind
FROM ranked_versions WHERE kind IS NOT NULL
