WITH $current_rows,
stamps AS (
    SELECT order_id, count(DISTINCT updated_at) AS versions, min(updated_at) AS first_seen_at
    FROM shop_orders GROUP BY ALL
)
SELECT * EXCLUDE (committed_at) FROM current_orders JOIN stamps USING (order_id)
