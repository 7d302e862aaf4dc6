WITH RECURSIVE $current_rows,
tokens AS (
    SELECT customer_id, 'person ' || customer_unique_id AS token FROM current_customers
    UNION
    SELECT customer_id, 'review ' || review_id
    FROM current_reviews JOIN current_orders USING (order_id) JOIN current_customers USING (customer_id)
),
spokes AS (SELECT customer_id, min(customer_id) OVER (PARTITION BY token) AS hub FROM tokens),
links(here, there) AS (SELECT customer_id, hub FROM spokes UNION SELECT hub, customer_id FROM spokes),
reached(customer_id, origin) AS (
    SELECT here, here FROM links GROUP BY here HAVING here <= min(there)
    UNION
    SELECT there, origin FROM reached JOIN links ON here = customer_id WHERE origin < there
),
grouped AS (SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY ALL)
SELECT customer_id, group_id, count(*) OVER members AS group_size,
       count(DISTINCT customer_unique_id) OVER members AS person_ids
FROM grouped JOIN current_customers USING (customer_id)
WINDOW members AS (PARTITION BY group_id)
