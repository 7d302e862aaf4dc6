WITH schedule(load_id, moment, lookback) AS (
    SELECT *, INTERVAL 1 HOUR
    FROM (VALUES (1, TIMESTAMP '2019-01-15'), (2, '2019-02-01'), (3, '2019-02-15'), (4, 'infinity'))
),
$replayed_loads
SELECT table_name, load_id, rows_read, rows_new, rows_recovered, cursor_to
FROM load_report
WHERE table_name IN ('shop_orders', 'order_items', 'order_payments', 'reviews')
