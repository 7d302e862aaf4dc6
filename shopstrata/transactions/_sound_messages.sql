-- Messages once each, and whether their rows keep the not-null, length and range rules.
messages AS (
    SELECT DISTINCT ON (message_id) * REPLACE (
               coalesce(item_rows, []) AS item_rows, coalesce(payment_rows, []) AS payment_rows
           )
    FROM incoming_orders
),
judged_messages AS (
    SELECT *, coalesce(
        order_id IS NOT NULL AND customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
        AND length(order_status) <= 20
        AND len(list_filter(item_rows, lambda i: i.order_item_id IS NULL OR i.shipping_limit_date IS NULL
                                                 OR i.price IS NULL OR i.freight_value IS NULL)) = 0
        AND len(list_filter(payment_rows, lambda p: p.payment_sequential IS NULL OR p.payment_type IS NULL
                                                    OR length(p.payment_type) > 20 OR p.payment_installments IS NULL
                                                    OR p.payment_value IS NULL)) = 0
        AND (review_row IS NULL
             OR review_row.review_id IS NOT NULL AND coalesce(review_row.review_score, 1) BETWEEN 1 AND 5),
        false) AS is_sound
    FROM messages
)
