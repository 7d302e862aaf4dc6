WITH $current_rows,
usual AS (SELECT product_id, median(price::DOUBLE) AS usual_price FROM current_items WHERE price < 5000 GROUP BY ALL)
SELECT order_id, order_item_id, product_id, seller_id, price, usual_price
FROM current_items LEFT JOIN usual USING (product_id) WHERE price >= 5000
