WITH $current_rows
SELECT date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
       coalesce(product_category_name_english, product_category_name, 'unknown') AS category,
       count(DISTINCT order_id) AS order_count, count(*) AS item_count,
       sum(price)::DECIMAL(20, 2) AS revenue, sum(freight_value)::DECIMAL(20, 2) AS freight
FROM current_items JOIN current_orders USING (order_id)
LEFT JOIN current_products USING (product_id) LEFT JOIN current_translations USING (product_category_name)
GROUP BY ALL
