order_versions AS (
    SELECT *, lag(order_status) OVER history AS previous_status, lag(updated_at) OVER history AS previous_updated_at
    FROM (SELECT DISTINCT ON (order_id, updated_at) * FROM shop_orders)
    WINDOW history AS (PARTITION BY order_id ORDER BY updated_at)
),
ranks(status, rank) AS (VALUES ('created', 0), ('processing', 1), ('invoiced', 1), ('shipped', 2), ('delivered', 3)),
ranked_versions AS (
    SELECT v.*, own.rank < earlier.rank AS falls
    FROM order_versions v
    LEFT JOIN ranks own ON own.status = order_status
    LEFT JOIN ranks earlier ON earlier.status = previous_status
)
