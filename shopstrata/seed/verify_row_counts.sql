WITH $all_versions,
expected(table_name, expected_rows) AS (
    VALUES ('customers', 99441), ('geolocation', 1000163), ('order_items', 112650), ('order_payments', 103886),
           ('shop_orders', 99441), ('product_category_name_translation', 71), ('products', 32951),
           ('reviews', 99224), ('sellers', 3095)
),
compared AS (
    SELECT table_name, count(DISTINCT row_key) AS row_count, any_value(expected_rows)::BIGINT AS expected_rows
    FROM expected LEFT JOIN all_versions USING (table_name)
    GROUP BY table_name
)
SELECT *, row_count - expected_rows AS difference, row_count = expected_rows AS ok,
       bool_and(row_count = expected_rows) OVER () AS all_ok
FROM compared
