WITH $current_rows,
purchases AS (
    SELECT customer_unique_id, date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
           min(purchase_month) OVER (PARTITION BY customer_unique_id) AS cohort_month
    FROM current_orders JOIN current_customers USING (customer_id)
),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_unique_id) AS size FROM purchases GROUP BY ALL)
SELECT cohort_month, datediff('month', cohort_month, purchase_month)::INT AS months_since,
       count(DISTINCT customer_unique_id) AS buyers, count(*) AS order_count, buyers / any_value(size) AS retention
FROM purchases JOIN cohorts USING (cohort_month) GROUP BY cohort_month, months_since
