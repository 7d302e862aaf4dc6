WITH $current_rows
SELECT order_id, order_item_id,
       greatest(round(price * 0.12, 2), 5)::DECIMAL(10, 2) AS freight_low,
       greatest(round(price * 0.28, 2), 5)::DECIMAL(10, 2) AS freight_high,
       freight_value BETWEEN freight_low AND freight_high AS freight_ok,
       order_purchase_timestamp + INTERVAL 3 DAY AS limit_from, order_purchase_timestamp + INTERVAL 10 DAY AS limit_to,
       shipping_limit_date BETWEEN limit_from AND limit_to AS limit_ok
FROM current_items LEFT JOIN current_orders USING (order_id)
WHERE NOT freight_ok OR NOT limit_ok
