WITH $current_rows,
weights(dimension, class_value, weight) AS (
    SELECT 'order_status', unnest(['delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing']),
           unnest([97, 1.1, 0.6, 0.6, 0.3, 0.3])
    UNION ALL SELECT 'payment_type', unnest(['credit_card', 'boleto', 'voucher', 'debit_card']),
                     unnest([73.9, 19, 5.6, 1.5])
    UNION ALL SELECT 'review_score', unnest(range(1, 6))::VARCHAR, unnest([11.5, 3.2, 8.2, 19.3, 57.8])
    UNION ALL SELECT 'items_per_order', unnest(range(1, 6))::VARCHAR, unnest([90.1, 7.6, 1.3, 0.5, 0.5])
    UNION ALL SELECT 'payment_installments', unnest(range(1, 13))::VARCHAR,
                     unnest([40, 15, 10, 8, 6, 5, 4, 3, 3, 3, 2, 1])
),
classes(dimension, class_value) AS (
    SELECT 'order_status', order_status FROM current_orders
    UNION ALL SELECT 'payment_type', payment_type FROM current_payments
    UNION ALL SELECT 'review_score', review_score::VARCHAR FROM current_reviews WHERE review_score IS NOT NULL
    UNION ALL SELECT 'items_per_order', count(*)::VARCHAR FROM current_items GROUP BY order_id
    UNION ALL SELECT 'payment_installments', payment_installments::VARCHAR
              FROM current_payments WHERE payment_type = 'credit_card'
),
compared AS (
    SELECT dimension, class_value, coalesce(n, 0) AS observed, sum(n) OVER (PARTITION BY dimension) AS total,
           coalesce(weight, 0) / sum(weight) OVER (PARTITION BY dimension) AS expected_share
    FROM (SELECT *, count(*) AS n FROM classes GROUP BY ALL) FULL JOIN weights USING (dimension, class_value)
)
SELECT dimension, class_value, observed, observed / total AS observed_share, expected_share,
       abs(observed / total - expected_share) AS abs_difference,
       pow(observed - total * expected_share, 2) / nullif(total * expected_share, 0) AS chi_square
FROM compared
