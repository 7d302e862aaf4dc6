WITH numbers(table_name, order_id, number) AS (
    SELECT 'order_items', order_id, order_item_id FROM order_items
    UNION
    SELECT 'order_payments', order_id, payment_sequential FROM order_payments
),
sequences AS (
    SELECT table_name, order_id, count(*) AS number_count, min(number) AS lowest, max(number) AS highest
    FROM numbers GROUP BY ALL
),
expected AS (SELECT *, unnest(generate_series(1, number_count)) AS number FROM sequences)
SELECT table_name, order_id, number_count, lowest, highest, min(number) AS first_missing
FROM expected ANTI JOIN numbers USING (table_name, order_id, number)
GROUP BY ALL
