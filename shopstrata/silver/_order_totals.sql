$current_rows,
owed AS (
    SELECT order_id, count(*) AS item_count, sum(price + freight_value)::DECIMAL(20, 2) AS items_total,
           max(price) AS top_price
    FROM current_items GROUP BY ALL
),
paid AS (
    SELECT order_id, count(*) AS payment_count, sum(payment_value)::DECIMAL(20, 2) AS paid_total
    FROM current_payments GROUP BY ALL
)
