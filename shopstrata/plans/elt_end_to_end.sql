WITH schedule(load_id, moment, lookback) AS (
    SELECT *, INTERVAL 0 HOUR FROM (VALUES (1, TIMESTAMP '2019-02-01'), (2, 'infinity'))
),
$replayed_loads,
silver AS (SELECT table_name, row_key, max(updated_at) FROM bronze GROUP BY ALL),
silver_orders AS (
    SELECT DISTINCT * FROM shop_orders WHERE ('shop_orders', json_array(order_id)::VARCHAR, updated_at) IN (FROM silver)
),
silver_items AS (
    SELECT DISTINCT * FROM order_items
    WHERE ('order_items', json_array(order_id, order_item_id)::VARCHAR, updated_at) IN (FROM silver)
),
silver_products AS (
    SELECT DISTINCT * FROM products WHERE ('products', json_array(product_id)::VARCHAR, updated_at) IN (FROM silver)
),
silver_names AS (
    SELECT DISTINCT * FROM product_category_name_translation
    WHERE ('product_category_name_translation', json_array(product_category_name)::VARCHAR, updated_at) IN (FROM silver)
)
SELECT date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
       coalesce(product_category_name_english, product_category_name, 'unknown') AS category,
       count(DISTINCT order_id) AS order_count, count(*) AS item_count,
       sum(price)::DECIMAL(20, 2) AS revenue, sum(freight_value)::DECIMAL(20, 2) AS freight
FROM silver_items JOIN silver_orders USING (order_id)
LEFT JOIN silver_products USING (product_id) LEFT JOIN silver_names USING (product_category_name)
GROUP BY ALL
