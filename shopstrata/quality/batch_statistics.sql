WITH $order_versions,
events AS (
    SELECT updated_at, 'order' AS kind, previous_status IS NULL AS is_new, previous_status, order_status,
           order_purchase_timestamp < updated_at - INTERVAL 48 HOUR AS is_odd
    FROM order_versions
    UNION ALL BY NAME
    SELECT updated_at, 'item' AS kind, price >= 5000 AS is_odd,
           row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY updated_at) = 1 AS is_new
    FROM order_items
    UNION ALL BY NAME
    SELECT updated_at, 'payment' AS kind,
           row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY updated_at) = 1 AS is_new
    FROM order_payments
    UNION ALL BY NAME
    SELECT updated_at, 'review' AS kind, review_score IS NULL AS is_odd,
           row_number() OVER (PARTITION BY review_id, order_id ORDER BY updated_at) = 1 AS is_new
    FROM reviews
)
SELECT updated_at,
       count(*) FILTER (is_new AND kind = 'order') AS new_orders,
       count(*) FILTER (is_new AND kind = 'item') AS new_items,
       count(*) FILTER (is_new AND kind = 'payment') AS new_payments,
       count(*) FILTER (is_new AND kind = 'review') AS new_reviews,
       count(*) FILTER (previous_status <> order_status) AS status_changes,
       count(*) FILTER (previous_status = 'shipped' AND order_status = 'created') AS bad_status,
       count(*) FILTER (is_new AND is_odd AND kind = 'order') AS backdated,
       count(*) FILTER (is_new AND is_odd AND kind = 'review') AS missing_score,
       count(*) FILTER (is_new AND is_odd AND kind = 'item') AS outlier_price
FROM events GROUP BY updated_at
