WITH RECURSIVE $categorised_items,
kept(category, pass_no, value) AS (
    SELECT category, 0, ln(price::DOUBLE) FROM categorised_items WHERE price > 0
    UNION ALL
    SELECT category, pass_no + 1, value FROM kept WHERE pass_no < 10
    WINDOW peers AS (PARTITION BY category)
    QUALIFY abs(value - avg(value) OVER peers) <= 3 * stddev_pop(value) OVER peers + 1e-9
),
fits AS (SELECT category, pass_no, count(*) AS n, avg(value) AS mu, stddev_pop(value) AS sigma FROM kept GROUP BY ALL)
SELECT category, max(n) AS item_count, min(n) AS kept_count, (count(DISTINCT n) - 1)::INT AS rounds,
       arg_max(mu, pass_no) AS mu, arg_max(sigma, pass_no) AS sigma
FROM fits GROUP BY category
