WITH $current_rows
SELECT product_id, product_category_name,
       coalesce(product_category_name_english, product_category_name, 'unknown') AS category,
       CASE WHEN product_category_name_english IS NOT NULL THEN 'translated'
            WHEN product_category_name IS NOT NULL THEN 'untranslated' ELSE 'no_category' END AS translation_state
FROM current_products LEFT JOIN current_translations USING (product_category_name)
