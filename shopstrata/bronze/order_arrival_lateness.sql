WITH $first_versions,
arrivals AS (
    SELECT updated_at::DATE AS arrival_day, order_purchase_timestamp AS purchase,
           epoch_us(updated_at) - epoch_us(order_purchase_timestamp) AS micros
    FROM first_orders
    WHERE updated_at > (SELECT min(updated_at) FROM shop_orders)
),
judged AS (
    SELECT *, purchase < (SELECT max(purchase) FROM arrivals e WHERE e.arrival_day < a.arrival_day) AS is_behind
    FROM arrivals a
)
SELECT arrival_day, count(*) AS order_count, count(*) FILTER (micros > 48 * 3600000000) AS late_orders,
       count(*) FILTER (is_behind) AS behind_orders, median(micros / 3.6e9) AS median_hours,
       max(micros / 3.6e9) AS max_hours
FROM judged GROUP BY ALL
