WITH $current_rows
SELECT product_category_name, count(DISTINCT product_id) AS product_count, count(price) AS item_count,
       coalesce(sum(price), 0)::DECIMAL(20, 2) AS revenue
FROM current_products
LEFT JOIN current_items USING (product_id)
ANTI JOIN product_category_name_translation USING (product_category_name)
WHERE product_category_name IS NOT NULL
GROUP BY ALL
