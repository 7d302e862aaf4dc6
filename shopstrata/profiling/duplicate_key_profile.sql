WITH $current_rows,
candidates(table_name, column_name, held) AS (
    SELECT 'reviews', 'review_id', list(review_id) FROM current_reviews
    UNION ALL SELECT 'reviews', 'order_id', list(order_id) FROM current_reviews
    UNION ALL SELECT 'customers', 'customer_unique_id', list(customer_unique_id) FROM current_customers
    UNION ALL SELECT 'shop_orders', 'customer_id', list(customer_id) FROM current_orders
    UNION ALL SELECT 'order_items', 'order_id', list(order_id) FROM current_items
    UNION ALL SELECT 'order_items', 'product_id', list(product_id) FROM current_items
    UNION ALL SELECT 'geolocation', 'geolocation_zip_code_prefix', list(geolocation_zip_code_prefix::VARCHAR)
              FROM current_geolocation
),
counted AS (
    SELECT *, count(*) AS copies FROM (SELECT table_name, column_name, unnest(held) AS value FROM candidates)
    WHERE value IS NOT NULL GROUP BY ALL
)
SELECT table_name, column_name, coalesce(sum(copies), 0)::BIGINT AS value_rows, count(value) AS distinct_values,
       count(*) FILTER (copies > 1) AS repeated_values, coalesce(max(copies), 0) AS max_copies,
       first(value ORDER BY copies DESC, value) AS top_value
FROM candidates LEFT JOIN counted USING (table_name, column_name)
GROUP BY table_name, column_name
