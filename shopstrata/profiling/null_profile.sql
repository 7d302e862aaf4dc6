WITH $current_rows,
profiles AS (
    SELECT 'customers' AS table_name, [count(*), count(COLUMNS(*)), count(if(COLUMNS(*)::VARCHAR = '', 1, NULL)),
           (typeof(any_value(COLUMNS(*))) = 'VARCHAR')::INT] FROM current_customers
    UNION ALL BY NAME
    SELECT 'sellers' AS table_name, [count(*), count(COLUMNS(*)), count(if(COLUMNS(*)::VARCHAR = '', 1, NULL)),
           (typeof(any_value(COLUMNS(*))) = 'VARCHAR')::INT] FROM current_sellers
    UNION ALL BY NAME
    SELECT 'products' AS table_name, [count(*), count(COLUMNS(*)), count(if(COLUMNS(*)::VARCHAR = '', 1, NULL)),
           (typeof(any_value(COLUMNS(*))) = 'VARCHAR')::INT] FROM current_products
    UNION ALL BY NAME
    SELECT 'geolocation' AS table_name, [count(*), count(COLUMNS(*)), count(if(COLUMNS(*)::VARCHAR = '', 1, NULL)),
           (typeof(any_value(COLUMNS(*))) = 'VARCHAR')::INT] FROM current_geolocation
    UNION ALL BY NAME
    SELECT 'product_category_name_translation' AS table_name,
           [count(*), count(COLUMNS(*)), count(if(COLUMNS(*)::VARCHAR = '', 1, NULL)),
           (typeof(any_value(COLUMNS(*))) = 'VARCHAR')::INT] FROM current_translations
    UNION ALL BY NAME
    SELECT 'shop_orders' AS table_name, [count(*), count(COLUMNS(*)), count(if(COLUMNS(*)::VARCHAR = '', 1, NULL)),
           (typeof(any_value(COLUMNS(*))) = 'VARCHAR')::INT] FROM current_orders
    UNION ALL BY NAME
    SELECT 'order_items' AS table_name, [count(*), count(COLUMNS(*)), count(if(COLUMNS(*)::VARCHAR = '', 1, NULL)),
           (typeof(any_value(COLUMNS(*))) = 'VARCHAR')::INT] FROM current_items
    UNION ALL BY NAME
    SELECT 'order_payments' AS table_name, [count(*), count(COLUMNS(*)), count(if(COLUMNS(*)::VARCHAR = '', 1, NULL)),
           (typeof(any_value(COLUMNS(*))) = 'VARCHAR')::INT] FROM current_payments
    UNION ALL BY NAME
    SELECT 'reviews' AS table_name, [count(*), count(COLUMNS(*)), count(if(COLUMNS(*)::VARCHAR = '', 1, NULL)),
           (typeof(any_value(COLUMNS(*))) = 'VARCHAR')::INT] FROM current_reviews
)
-- Each list holds: rows, non-null values, empty texts, and whether the column is text.
SELECT table_name, column_name, counts[1] AS row_count, counts[1] - counts[2] AS null_count,
       null_count / nullif(row_count, 0) AS null_share, if(counts[4] = 1, counts[3], NULL) AS empty_count
FROM (UNPIVOT profiles ON COLUMNS(* EXCLUDE (table_name, updated_at, committed_at)) INTO NAME column_name VALUE counts)
