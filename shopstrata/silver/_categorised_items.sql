$current_rows,
categorised_items AS (
    SELECT order_id, order_item_id, coalesce(product_category_name, 'unknown') AS category, price
    FROM current_items LEFT JOIN current_products USING (product_id)
)
