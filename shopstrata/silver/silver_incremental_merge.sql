WITH offers AS (
    SELECT DISTINCT ON (order_id, load_id) *,
           CASE WHEN committed_at <= '2019-01-15' THEN 1 WHEN committed_at <= '2019-02-01' THEN 2
                WHEN committed_at <= '2019-02-15' THEN 3 ELSE 4 END::BIGINT AS load_id
    FROM shop_orders ORDER BY updated_at DESC
),
weighed AS (SELECT *, updated_at < max(updated_at) OVER (PARTITION BY order_id ORDER BY load_id) AS ignored FROM offers)
SELECT * EXCLUDE (committed_at, load_id, ignored), min(load_id) OVER per_order AS first_load, load_id AS last_load,
       count(*) FILTER (ignored) OVER per_order AS ignored_offers
FROM weighed
WINDOW per_order AS (PARTITION BY order_id)
QUALIFY updated_at = max(updated_at) OVER per_order
