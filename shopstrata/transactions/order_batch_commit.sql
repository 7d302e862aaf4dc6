WITH $sound_messages,
items AS (SELECT message_id, unnest(item_rows, recursive := true) FROM messages),
payments AS (SELECT message_id, unnest(payment_rows, recursive := true) FROM messages),
faulty AS (
    SELECT message_id FROM judged_messages WHERE NOT is_sound
    UNION SELECT message_id FROM messages ANTI JOIN customers USING (customer_id)
    UNION SELECT message_id FROM items ANTI JOIN products USING (product_id) WHERE product_id IS NOT NULL
    UNION SELECT message_id FROM items ANTI JOIN sellers USING (seller_id) WHERE seller_id IS NOT NULL
    UNION SELECT message_id FROM items GROUP BY message_id, order_item_id HAVING count(*) > 1
    UNION SELECT message_id FROM payments GROUP BY message_id, payment_sequential HAVING count(*) > 1
    UNION SELECT message_id FROM messages QUALIFY message_id > min(message_id) OVER (PARTITION BY order_id)
    UNION SELECT message_id FROM messages WHERE order_id IN (
        SELECT order_id FROM shop_orders UNION SELECT order_id FROM order_items
        UNION SELECT order_id FROM order_payments UNION SELECT order_id FROM reviews
    )
),
writes(batch_id, is_faulty, n_orders, n_items, n_payments, n_reviews, n_updates) AS (
    SELECT batch_id, message_id IN (FROM faulty), 1, len(item_rows), len(payment_rows), (review_row IS NOT NULL)::INT, 0
    FROM messages
    UNION ALL
    SELECT batch_id, order_status IS NULL OR length(order_status) > 20, 0, 0, 0, 0, 1
    FROM (SELECT DISTINCT * FROM status_updates)
)
SELECT batch_id, count(*) FILTER (is_faulty) AS faults, faults = 0 AS committed,
       if(faults = 0, sum(n_orders), 0)::BIGINT AS new_orders, if(faults = 0, sum(n_items), 0)::BIGINT AS new_items,
       if(faults = 0, sum(n_payments), 0)::BIGINT AS new_payments,
       if(faults = 0, sum(n_reviews), 0)::BIGINT AS new_reviews, if(faults = 0, sum(n_updates), 0)::BIGINT AS updates
FROM writes GROUP BY batch_id
