WITH $current_rows,
steps(step, started, ended, shortest, longest) AS (
    SELECT 'approval', order_purchase_timestamp, order_approved_at, INTERVAL 5 MINUTE, INTERVAL 120 MINUTE
    FROM current_orders
    UNION ALL
    SELECT 'estimate', order_purchase_timestamp, order_estimated_delivery_date, INTERVAL 10 DAY, INTERVAL 30 DAY
    FROM current_orders
    UNION ALL
    SELECT 'handover', order_approved_at, order_delivered_carrier_date, INTERVAL 1 DAY, INTERVAL 5 DAY
    FROM current_orders
    UNION ALL
    SELECT 'delivery', order_delivered_carrier_date, order_delivered_customer_date, INTERVAL 1 DAY, INTERVAL 7 DAY
    FROM current_orders
    UNION ALL
    SELECT 'review', order_delivered_customer_date, review_creation_date, INTERVAL 1 DAY, INTERVAL 30 DAY
    FROM current_reviews JOIN current_orders USING (order_id)
    UNION ALL
    SELECT 'answer', review_creation_date, review_answer_timestamp, INTERVAL 0 DAY, INTERVAL 7 DAY
    FROM current_reviews
)
SELECT step, date_trunc('month', started)::DATE AS start_month, count(*) AS checked,
       count(*) FILTER (ended < started + shortest) AS too_short,
       count(*) FILTER (ended > started + longest) AS too_long
FROM steps WHERE started IS NOT NULL AND ended IS NOT NULL
GROUP BY ALL
