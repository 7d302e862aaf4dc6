WITH $current_rows,
events AS (
    SELECT * EXCLUDE (committed_at), 0 AS kind, 0 AS write_id FROM current_orders
    UNION ALL BY NAME
    SELECT COLUMNS('^(order|customer)_'), batch_ts AS updated_at, 1 AS kind, message_id AS write_id
    FROM incoming_orders
    WHERE length(order_status) <= 20 AND customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
    UNION ALL BY NAME
    SELECT COLUMNS('^order_'), batch_ts AS updated_at, 2 AS kind, update_id AS write_id
    FROM status_updates WHERE length(order_status) <= 20
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY kind > 0, updated_at, kind, write_id) AS step
    FROM events WHERE order_id IS NOT NULL
)
SELECT order_id,
       last(customer_id ORDER BY step) FILTER (kind < 2) AS customer_id,
       last(order_status ORDER BY step) AS order_status,
       last(order_purchase_timestamp ORDER BY step) FILTER (kind < 2) AS order_purchase_timestamp,
       last(order_approved_at ORDER BY step) FILTER (kind < 2) AS order_approved_at,
       last(order_delivered_carrier_date ORDER BY step) FILTER (kind < 2) AS order_delivered_carrier_date,
       last(order_delivered_customer_date ORDER BY step) AS order_delivered_customer_date,
       last(order_estimated_delivery_date ORDER BY step) FILTER (kind < 2) AS order_estimated_delivery_date,
       last(updated_at ORDER BY step) AS updated_at,
       CASE WHEN min(kind) = 1 THEN 'inserted' WHEN max(kind) > 0 THEN 'updated' ELSE 'untouched' END AS outcome
FROM numbered GROUP BY order_id HAVING min(kind) < 2
