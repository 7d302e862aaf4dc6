WITH $all_versions,
present AS (FROM all_rows QUALIFY updated_at = max(updated_at) OVER (PARTITION BY table_name, row_key)),
required(table_name, names) AS (
    VALUES
    ('customers', 'customer_id customer_unique_id customer_zip_code_prefix customer_city customer_state'),
    ('sellers', 'seller_id seller_zip_code_prefix seller_city seller_state'),
    ('products', 'product_id'),
    ('geolocation', 'geolocation_id geolocation_zip_code_prefix geolocation_lat geolocation_lng geolocation_city '
        || 'geolocation_state'),
    ('product_category_name_translation', 'product_category_name product_category_name_english'),
    ('shop_orders', 'order_id customer_id order_status order_purchase_timestamp'),
    ('order_items', 'order_id order_item_id shipping_limit_date price freight_value'),
    ('order_payments', 'order_id payment_sequential payment_type payment_installments payment_value'),
    ('reviews', 'review_id order_id')
),
rules(table_name, kind, name, parent) AS (
    SELECT table_name, 'not_null', unnest(split(names, ' ')), NULL FROM required
    UNION ALL SELECT table_name, unnest(['key_unique', 'key_filled']), NULL, NULL FROM table_names
    UNION ALL VALUES
    ('customers', 'exact_length', 'customer_state', NULL), ('sellers', 'exact_length', 'seller_state', NULL),
    ('geolocation', 'exact_length', 'geolocation_state', NULL), ('shop_orders', 'max_length', 'order_status', NULL),
    ('order_payments', 'max_length', 'payment_type', NULL), ('reviews', 'range', 'review_score', NULL),
    ('shop_orders', 'reference', 'customer_id', 'customers'), ('order_items', 'reference', 'product_id', 'products'),
    ('order_items', 'reference', 'seller_id', 'sellers'), ('order_items', 'reference', 'order_id', 'shop_orders'),
    ('order_payments', 'reference', 'order_id', 'shop_orders'), ('reviews', 'reference', 'order_id', 'shop_orders')
),
tested AS (
    SELECT *, whole_row ->> name AS value, count(*) OVER (PARTITION BY table_name, kind, name, row_key) AS holders
    FROM rules LEFT JOIN present USING (table_name)
)
SELECT t.table_name, concat_ws(':', kind, name) AS test,
       count(t.row_key) FILTER (kind <> 'reference' OR value IS NOT NULL) AS checked,
       count(t.row_key) FILTER (CASE kind
           WHEN 'not_null' THEN value IS NULL
           WHEN 'key_unique' THEN holders > 1
           WHEN 'key_filled' THEN json_contains(t.row_key, 'null')
           WHEN 'exact_length' THEN length(value) <> 2
           WHEN 'max_length' THEN length(value) > 20
           WHEN 'range' THEN TRY_CAST(value AS INT) NOT BETWEEN 1 AND 5
           ELSE value IS NOT NULL AND p.row_key IS NULL END) AS failed
FROM tested t LEFT JOIN present p ON p.table_name = t.parent AND p.row_key = json_array(t.value)
GROUP BY ALL
