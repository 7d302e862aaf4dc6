-- Each key's row with the greatest updated_at, once.
current_customers AS (SELECT DISTINCT ON (customer_id) * FROM customers ORDER BY updated_at DESC),
current_sellers AS (SELECT DISTINCT ON (seller_id) * FROM sellers ORDER BY updated_at DESC),
current_products AS (SELECT DISTINCT ON (product_id) * FROM products ORDER BY updated_at DESC),
current_geolocation AS (SELECT DISTINCT ON (geolocation_id) * FROM geolocation ORDER BY updated_at DESC),
current_translations AS (
    SELECT DISTINCT ON (product_category_name) * FROM product_category_name_translation ORDER BY updated_at DESC
),
current_orders AS (SELECT DISTINCT ON (order_id) * FROM shop_orders ORDER BY updated_at DESC),
current_items AS (SELECT DISTINCT ON (order_id, order_item_id) * FROM order_items ORDER BY updated_at DESC),
current_payments AS (
    SELECT DISTINCT ON (order_id, payment_sequential) * FROM order_payments ORDER BY updated_at DESC
),
current_reviews AS (SELECT DISTINCT ON (review_id, order_id) * FROM reviews ORDER BY updated_at DESC)
