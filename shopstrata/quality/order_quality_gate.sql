WITH $order_totals,
timed AS (
    SELECT *, list_filter([order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                           order_delivered_customer_date], lambda t: t IS NOT NULL) AS times
    FROM current_orders
)
SELECT order_id, order_status,
       concat_ws(',', if(times <> list_sort(times), 'chronology', NULL),
                 if(customer_state IS NULL, 'no_customer', NULL),
                 if(item_count IS NULL, 'no_items', NULL), if(payment_count IS NULL, 'no_payment', NULL),
                 if(top_price >= 5000, 'outlier_price', NULL),
                 if(abs(paid_total - items_total) > 0.01, 'payment_mismatch', NULL)) AS reasons,
       reasons = '' AS published
FROM timed LEFT JOIN current_customers USING (customer_id)
LEFT JOIN owed USING (order_id) LEFT JOIN paid USING (order_id)
