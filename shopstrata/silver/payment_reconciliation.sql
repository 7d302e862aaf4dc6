WITH $order_totals
SELECT order_id, items_total, paid_total, coalesce(paid.payment_count, 0) AS payment_count,
       (paid_total - items_total)::DECIMAL(20, 2) AS difference,
       (sign(items_total) * (((abs(items_total) * 200)::HUGEINT + paid.payment_count) // (2 * paid.payment_count))
        * 0.01)::DECIMAL(20, 2) AS even_share,
       CASE WHEN items_total IS NULL THEN 'no_items' WHEN paid_total IS NULL THEN 'no_payment'
            WHEN difference > 0.01 THEN 'overpaid' WHEN difference < -0.01 THEN 'underpaid' ELSE 'ok' END AS verdict
FROM owed FULL JOIN paid USING (order_id)
