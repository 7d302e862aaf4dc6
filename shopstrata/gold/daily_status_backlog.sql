WITH days AS (SELECT DISTINCT updated_at::DATE AS report_day FROM shop_orders),
standing AS (
    SELECT report_day, arg_max(order_status, updated_at) AS order_status,
           arg_max(order_status, updated_at) FILTER (updated_at::DATE < report_day) AS day_before
    FROM days JOIN shop_orders ON updated_at::DATE <= report_day
    GROUP BY report_day, order_id
)
SELECT report_day, order_status, count(*) AS order_count,
       count(*) FILTER (day_before IS DISTINCT FROM order_status) AS entered
FROM standing GROUP BY ALL
