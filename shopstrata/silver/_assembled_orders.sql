$order_totals,
scores AS (
    SELECT order_id, count(*) AS review_count, avg(review_score) AS mean_score FROM current_reviews GROUP BY ALL
),
assembled_orders AS (
    SELECT order_id, order_status, customer_unique_id, customer_state,
           coalesce(item_count, 0) AS item_count, coalesce(items_total, 0) AS items_total,
           coalesce(payment_count, 0) AS payment_count, coalesce(paid_total, 0) AS paid_total,
           coalesce(review_count, 0) AS review_count, mean_score
    FROM current_orders
    LEFT JOIN current_customers USING (customer_id)
    LEFT JOIN owed USING (order_id) LEFT JOIN paid USING (order_id) LEFT JOIN scores USING (order_id)
)
