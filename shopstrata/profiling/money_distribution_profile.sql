WITH $current_rows,
amounts(column_name, amount) AS (
    SELECT unnest(['price', 'freight_value']), unnest([price, freight_value]) FROM current_items
    UNION ALL SELECT 'payment_value', payment_value FROM current_payments
    UNION ALL SELECT unnest(['price', 'freight_value', 'payment_value']), NULL
)
SELECT column_name, count(amount) AS value_count, min(amount) AS min_value, max(amount) AS max_value,
       avg(amount) AS mean_value, stddev_pop(amount) AS stddev,
       quantile_cont(amount::DOUBLE, 0.25) AS p25, quantile_cont(amount::DOUBLE, 0.5) AS p50,
       quantile_cont(amount::DOUBLE, 0.75) AS p75, quantile_cont(amount::DOUBLE, 0.99) AS p99
FROM amounts GROUP BY column_name
