WITH $first_versions
SELECT order_id, updated_at AS first_seen_at, order_purchase_timestamp,
       (epoch_us(updated_at) - epoch_us(order_purchase_timestamp)) // 86400000000 AS days_back
FROM first_orders
WHERE updated_at > (SELECT min(updated_at) FROM shop_orders)
  AND order_purchase_timestamp < updated_at - INTERVAL 48 HOUR
