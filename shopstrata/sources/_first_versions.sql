-- Each key's row with the smallest updated_at, once.
first_orders AS (FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at) = 1),
first_items AS (
    FROM order_items QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY updated_at) = 1
),
first_reviews AS (FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id, order_id ORDER BY updated_at) = 1)
