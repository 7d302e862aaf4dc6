WITH $order_versions,
moves AS (
    SELECT previous_status AS from_status, order_status AS to_status,
           (epoch_us(updated_at) - epoch_us(lag(updated_at) OVER (PARTITION BY order_id ORDER BY updated_at))) / 3.6e9
           AS stayed
    FROM order_versions WHERE previous_status IS DISTINCT FROM order_status
)
SELECT from_status, to_status, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share,
       median(stayed) AS median_hours, max(stayed) AS max_hours
FROM moves WHERE from_status IS NOT NULL GROUP BY from_status, to_status
