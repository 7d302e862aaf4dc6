WITH $current_rows,
sold AS (
    SELECT * FROM current_items
    JOIN (SELECT order_id, order_item_id, min(updated_at) AS sold_at FROM order_items GROUP BY ALL)
    USING (order_id, order_item_id)
)
SELECT order_id, order_item_id, i.product_id, i.seller_id, price, sold_at,
       product_then.product_category_name AS category_then, product_now.product_category_name AS category_now,
       seller_then.seller_state AS seller_state_then, seller_now.seller_state AS seller_state_now
FROM sold i
ASOF LEFT JOIN products product_then ON i.product_id = product_then.product_id AND sold_at >= product_then.updated_at
ASOF LEFT JOIN sellers seller_then ON i.seller_id = seller_then.seller_id AND sold_at >= seller_then.updated_at
LEFT JOIN current_products product_now ON i.product_id = product_now.product_id
LEFT JOIN current_sellers seller_now ON i.seller_id = seller_now.seller_id
