WITH $current_rows,
winners AS (
    SELECT DISTINCT ON (order_id) *, count(DISTINCT update_id) OVER (PARTITION BY order_id) AS matched
    FROM status_updates WHERE length(order_status) <= 20
    ORDER BY batch_ts DESC, update_id DESC
)
SELECT o.* EXCLUDE (committed_at) REPLACE (
           coalesce(w.order_status, o.order_status) AS order_status,
           if(matched > 0, w.order_delivered_customer_date, o.order_delivered_customer_date)
               AS order_delivered_customer_date,
           coalesce(w.batch_ts, o.updated_at) AS updated_at
       ),
       coalesce(matched, 0) AS matched_updates
FROM current_orders o LEFT JOIN winners w USING (order_id)
