WITH $order_versions,
$first_versions,
checks(updated_at, rule, percent, fails) AS (
    SELECT updated_at, 'backdated', 5, order_purchase_timestamp < updated_at - INTERVAL 48 HOUR
    FROM order_versions WHERE previous_status IS NULL AND updated_at > (SELECT min(updated_at) FROM shop_orders)
    UNION ALL
    SELECT updated_at, 'bad_status', 1, order_status = 'created'
    FROM order_versions WHERE previous_status = 'shipped' AND order_status <> 'shipped'
    UNION ALL
    SELECT updated_at, 'missing_score', 2, review_score IS NULL
    FROM first_reviews WHERE updated_at > (SELECT min(updated_at) FROM reviews)
    UNION ALL
    SELECT updated_at, 'outlier_price', 1, price >= 5000
    FROM first_items WHERE updated_at > (SELECT min(updated_at) FROM order_items)
)
SELECT updated_at::DATE AS stamp_day, rule, count(*) AS checked, count(*) FILTER (fails) AS failed,
       failed / checked AS rate, percent / 100 AS target_rate, failed * 100 > checked * percent AS above_target
FROM checks GROUP BY stamp_day, rule, percent
