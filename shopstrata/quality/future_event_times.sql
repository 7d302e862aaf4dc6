WITH $current_rows,
events AS (
    SELECT 'shop_orders' AS table_name, order_id, '' AS review_id, column_name, event_time, updated_at
    FROM current_orders UNPIVOT (event_time FOR column_name IN (
        order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date))
    UNION ALL
    SELECT 'reviews', order_id, review_id, column_name, event_time, updated_at
    FROM current_reviews UNPIVOT (event_time FOR column_name IN (review_creation_date, review_answer_timestamp))
)
SELECT * FROM events WHERE event_time > updated_at
