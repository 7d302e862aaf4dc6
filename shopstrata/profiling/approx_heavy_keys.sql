WITH keys(column_name, key_value) AS (
    SELECT 'geolocation_zip_code_prefix', geolocation_zip_code_prefix::VARCHAR FROM geolocation
    UNION ALL SELECT unnest(['seller_id', 'product_id']), unnest([seller_id, product_id]) FROM order_items
    UNION ALL SELECT 'customer_id', customer_id FROM shop_orders
)
SELECT column_name, key_value, count(*) AS estimated_rows,
       (sum(count(*)) OVER (PARTITION BY column_name))::BIGINT AS total_rows
FROM keys WHERE key_value IS NOT NULL
GROUP BY column_name, key_value
QUALIFY estimated_rows * 100 >= total_rows
