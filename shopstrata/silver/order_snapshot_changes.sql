WITH earlier AS (
    SELECT DISTINCT ON (order_id) * FROM shop_orders WHERE committed_at <= '2019-01-15' ORDER BY updated_at DESC
),
later AS (SELECT DISTINCT ON (order_id) * FROM shop_orders WHERE committed_at <= '2019-02-01' ORDER BY updated_at DESC),
compared AS (
    SELECT order_id, a.order_status AS old_status, b.order_status AS new_status, concat_ws(',',
        if(a.customer_id <> b.customer_id, 'customer_id', NULL),
        if(a.order_status <> b.order_status, 'order_status', NULL),
        if(a.order_purchase_timestamp <> b.order_purchase_timestamp, 'order_purchase_timestamp', NULL),
        if(a.order_approved_at IS DISTINCT FROM b.order_approved_at, 'order_approved_at', NULL),
        if(a.order_delivered_carrier_date IS DISTINCT FROM b.order_delivered_carrier_date,
           'order_delivered_carrier_date', NULL),
        if(a.order_delivered_customer_date IS DISTINCT FROM b.order_delivered_customer_date,
           'order_delivered_customer_date', NULL),
        if(a.order_estimated_delivery_date IS DISTINCT FROM b.order_estimated_delivery_date,
           'order_estimated_delivery_date', NULL)) AS differing
    FROM later b LEFT JOIN earlier a USING (order_id)
    WHERE a.updated_at IS DISTINCT FROM b.updated_at
)
SELECT order_id,
       CASE WHEN old_status IS NULL THEN 'inserted' WHEN differing = '' THEN 'restamped' ELSE 'updated' END AS change,
       old_status, new_status, if(change = 'updated', differing, NULL) AS changed_columns
FROM compared
