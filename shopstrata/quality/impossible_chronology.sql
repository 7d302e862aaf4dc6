WITH $current_rows,
checks AS (
    SELECT order_id,
           unnest(['approved_before_purchase', 'carrier_before_approved', 'delivered_before_carrier']) AS rule,
           order_status,
           epoch_us(unnest([order_purchase_timestamp, order_approved_at, order_delivered_carrier_date]))
           - epoch_us(unnest([order_approved_at, order_delivered_carrier_date, order_delivered_customer_date]))
           AS early_micros
    FROM current_orders
)
SELECT * FROM checks WHERE early_micros > 0
