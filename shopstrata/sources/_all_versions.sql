-- The versions of all nine tables, copies once, with key and content as JSON text.
table_names(table_name) AS (
    VALUES ('customers'), ('sellers'), ('products'), ('geolocation'), ('product_category_name_translation'),
           ('shop_orders'), ('order_items'), ('order_payments'), ('reviews')
),
all_rows(table_name, row_key, whole_row, updated_at, committed_at) AS (
    SELECT 'customers', json_array(customer_id), to_json(t), updated_at, committed_at FROM customers t
    UNION SELECT 'sellers', json_array(seller_id), to_json(t), updated_at, committed_at FROM sellers t
    UNION SELECT 'products', json_array(product_id), to_json(t), updated_at, committed_at FROM products t
    UNION SELECT 'geolocation', json_array(geolocation_id), to_json(t), updated_at, committed_at FROM geolocation t
    UNION SELECT 'product_category_name_translation', json_array(product_category_name), to_json(t),
                 updated_at, committed_at
          FROM product_category_name_translation t
    UNION SELECT 'shop_orders', json_array(order_id), to_json(t), updated_at, committed_at FROM shop_orders t
    UNION SELECT 'order_items', json_array(order_id, order_item_id), to_json(t), updated_at, committed_at
          FROM order_items t
    UNION SELECT 'order_payments', json_array(order_id, payment_sequential), to_json(t), updated_at, committed_at
          FROM order_payments t
    UNION SELECT 'reviews', json_array(review_id, order_id), to_json(t), updated_at, committed_at FROM reviews t
),
all_versions AS (
    SELECT table_name, row_key::VARCHAR AS row_key, updated_at, committed_at,
           split_part(whole_row::VARCHAR, ',"updated_at":', 1) AS content
    FROM all_rows
)
