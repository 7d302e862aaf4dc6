WITH $three_loads,
compared AS (
    SELECT table_name, count(b.updated_at) AS stored, bool_or(b.updated_at = h.updated_at) AS matches
    FROM held h LEFT JOIN bronze b USING (table_name, row_key)
    WHERE h.load_id = 3
    GROUP BY table_name, row_key
)
SELECT table_name, count(stored) AS source_keys, count(*) FILTER (stored = 0) AS missing_keys,
       count(*) FILTER (NOT matches) AS stale_keys, count(*) FILTER (matches) AS matching_keys,
       (coalesce(sum(stored), 0) + missing_keys + stale_keys)::BIGINT AS bronze_rows
FROM table_names LEFT JOIN compared USING (table_name)
GROUP BY table_name
