WITH $current_rows,
judged AS (
    SELECT review_id, order_id, review_score, order_status,
           CASE WHEN o.updated_at IS NULL THEN 'no_order'
                WHEN order_status <> 'delivered' THEN 'not_delivered'
                WHEN review_creation_date::DATE < order_delivered_customer_date::DATE THEN 'before_delivery'
           END AS reason
    FROM current_reviews LEFT JOIN current_orders o USING (order_id)
)
SELECT * FROM judged WHERE reason IS NOT NULL
