-- The CSV records taken apart: data_records, one row per field of the well-formed ones (cells), and judged.
layouts(table_name, key_size, specs) AS (
    VALUES
    ('customers', 1, 'customer_id! customer_unique_id! customer_zip_code_prefix!:int customer_city! customer_state!'),
    ('sellers', 1, 'seller_id! seller_zip_code_prefix!:int seller_city! seller_state!'),
    ('products', 1, 'product_id! product_category_name product_name_lenght:int product_description_lenght:int '
        || 'product_photos_qty:int product_weight_g:int product_length_cm:int product_height_cm:int '
        || 'product_width_cm:int'),
    ('geolocation', 0, 'geolocation_zip_code_prefix!:int geolocation_lat!:double geolocation_lng!:double '
        || 'geolocation_city! geolocation_state!'),
    ('product_category_name_translation', 1, 'product_category_name! product_category_name_english!'),
    ('shop_orders', 1, 'order_id! customer_id! order_status! order_purchase_timestamp!:time order_approved_at:time '
        || 'order_delivered_carrier_date:time order_delivered_customer_date:time order_estimated_delivery_date:time'),
    ('order_items', 2, 'order_id! order_item_id!:int product_id seller_id shipping_limit_date!:time price!:money '
        || 'freight_value!:money'),
    ('order_payments', 2, 'order_id! payment_sequential!:int payment_type! payment_installments!:int '
        || 'payment_value!:money'),
    ('reviews', 2, 'review_id! order_id! review_score:smallint review_comment_title review_comment_message '
        || 'review_creation_date:time review_answer_timestamp:time')
),
declared AS (
    SELECT table_name, place, place <= key_size AS is_key, regexp_extract(spec, '\w+') AS column_name,
           contains(spec, '!') AS required, split_part(spec, ':', 2) AS kind,
           nullif(CASE column_name WHEN 'customer_id' THEN 'customers' WHEN 'product_id' THEN 'products'
                  WHEN 'seller_id' THEN 'sellers' WHEN 'order_id' THEN 'shop_orders' END, table_name) AS parent_table
    FROM (SELECT *, unnest(split(specs, ' ')) AS spec, generate_subscripts(split(specs, ' '), 1) AS place FROM layouts)
),
tokenised AS (
    SELECT r.*, len(split(specs, ' ')) AS width,
           if(record_no = 0 AND starts_with(raw_text, chr(65279)), raw_text[2:], raw_text) || ',' AS body,
           regexp_extract_all(body, '("(?:[^"]|"")*"|[^,"\r\n]*),', 1) AS tokens,
           if(array_to_string(tokens, ',') || ',' = body, list_transform(
               tokens, lambda t: if(starts_with(t, '"'), replace(t[2:-2], '""', '"'), nullif(t, ''))), NULL) AS fields
    FROM csv_records r JOIN layouts USING (table_name)
),
data_records AS (SELECT * FROM tokenised WHERE record_no <> 0),
cells AS (
    SELECT *,
           CASE WHEN kind = '' THEN field
                WHEN kind = 'time' THEN if(
                    strftime(try_strptime(field, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = field AND field >= '0001',
                    field, NULL)
                WHEN NOT regexp_full_match(field, '[+-]?[0-9]+(\.[0-9]+)?') THEN NULL
                WHEN kind = 'money' THEN TRY_CAST(field AS DECIMAL(10, 2))::VARCHAR
                WHEN kind = 'double' THEN if(isfinite(TRY_CAST(field AS DOUBLE)), field, NULL)
                WHEN contains(field, '.') THEN NULL
                WHEN kind = 'int' THEN TRY_CAST(field AS INT)::VARCHAR
                ELSE TRY_CAST(field AS SMALLINT)::VARCHAR END AS value,
           CASE WHEN column_name LIKE '%_state' AND length(field) <> 2 THEN 'exact_length'
                WHEN column_name IN ('order_status', 'payment_type') AND length(field) > 20 THEN 'max_length'
                WHEN column_name = 'review_score' AND TRY_CAST(value AS INT) NOT BETWEEN 1 AND 5 THEN 'score_range'
           END AS rule
    FROM (
        SELECT record_id, export_no, table_name, unnest(fields) AS field, generate_subscripts(fields, 1) AS place
        FROM data_records WHERE len(fields) = width
    ) JOIN declared USING (table_name, place)
),
judged AS (
    SELECT r.record_id, r.export_no, r.table_name, raw_text,
           list(value ORDER BY place) AS vals,
           list(value ORDER BY place) FILTER (is_key) AS key,
           list(field ORDER BY place) FILTER (NOT is_key) AS content,
           CASE WHEN count(place) = 0 THEN 'malformed'
                WHEN bool_or(field IS NOT NULL AND value IS NULL) THEN 'bad_value'
                WHEN bool_or(required AND field IS NULL) THEN 'missing_value'
                WHEN bool_or(rule LIKE '%length') THEN 'bad_length'
                WHEN bool_or(rule = 'score_range') THEN 'out_of_range' END AS fault
    FROM data_records r LEFT JOIN cells USING (record_id)
    GROUP BY r.record_id, r.export_no, r.table_name, raw_text
)
