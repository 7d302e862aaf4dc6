WITH $current_rows
SELECT order_id, order_status,
       CASE WHEN order_status IN ('shipped', 'delivered') THEN if(order_delivered_carrier_date IS NULL, 'missing', 'ok')
            ELSE if(order_delivered_carrier_date IS NULL, 'ok', 'unexpected') END AS carrier_check,
       CASE WHEN order_status = 'delivered' THEN if(order_delivered_customer_date IS NULL, 'missing', 'ok')
            ELSE if(order_delivered_customer_date IS NULL, 'ok', 'unexpected') END AS delivery_check
FROM current_orders WHERE carrier_check <> 'ok' OR delivery_check <> 'ok'
