WITH versions AS (
    SELECT DISTINCT customer_id, updated_at, customer_zip_code_prefix, customer_city, customer_state,
           (customer_zip_code_prefix, customer_city, customer_state) AS address
    FROM customers
),
marked AS (
    SELECT *, address IS DISTINCT FROM lag(address) OVER (PARTITION BY customer_id ORDER BY updated_at) AS moved
    FROM versions
),
numbered AS (
    SELECT *, count(*) FILTER (moved) OVER (PARTITION BY customer_id ORDER BY updated_at) AS period_no FROM marked
)
SELECT customer_id, period_no, customer_zip_code_prefix, customer_city, customer_state, min(updated_at) AS valid_from,
       lead(min(updated_at)) OVER (PARTITION BY customer_id ORDER BY period_no) AS valid_to, count(*) AS versions
FROM numbered
GROUP BY customer_id, period_no, customer_zip_code_prefix, customer_city, customer_state
