WITH $categorised_items,
fences AS (
    SELECT category, quantile_cont((price * 100)::BIGINT, 0.25) AS low,
           quantile_cont((price * 100)::BIGINT, 0.75) AS high,
           high + 3 * (high - low) AS reach
    FROM categorised_items GROUP BY category
)
SELECT order_id, order_item_id, category, price, low / 100 AS q1, high / 100 AS q3, reach / 100 AS fence
FROM categorised_items JOIN fences USING (category) WHERE (price * 100)::BIGINT > reach
