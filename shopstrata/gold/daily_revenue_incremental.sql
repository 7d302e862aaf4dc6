WITH moments(is_final, moment) AS (VALUES (false, TIMESTAMP '2019-02-01'), (true, 'infinity')),
held_orders AS (
    SELECT DISTINCT ON (is_final, order_id) * FROM moments JOIN shop_orders ON committed_at <= moment
    ORDER BY updated_at DESC
),
held_items AS (
    SELECT DISTINCT ON (is_final, order_id, order_item_id) * FROM moments JOIN order_items ON committed_at <= moment
    ORDER BY updated_at DESC
),
reports AS (
    SELECT is_final, order_purchase_timestamp::DATE AS purchase_day, order_status,
           count(DISTINCT order_id) AS order_count, coalesce(sum(price + freight_value), 0)::DECIMAL(20, 2) AS revenue
    FROM held_orders LEFT JOIN held_items USING (is_final, order_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (is_final),
       lag(revenue) OVER (PARTITION BY purchase_day, order_status ORDER BY is_final) AS previous_revenue
FROM reports QUALIFY is_final
