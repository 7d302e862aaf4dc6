WITH $all_versions,
marked AS (
    SELECT table_name, updated_at, count(*) OVER (PARTITION BY table_name, updated_at) AS tied,
           max(epoch_us(updated_at)) OVER (
               PARTITION BY table_name ORDER BY epoch_us(committed_at)
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) - epoch_us(updated_at) AS behind
    FROM all_versions
)
SELECT table_name, count(updated_at) AS versions, count(DISTINCT updated_at) AS distinct_stamps,
       coalesce(max(tied), 0) AS largest_tie, first(updated_at ORDER BY tied DESC, updated_at) AS largest_tie_stamp,
       count(*) FILTER (behind > 0) AS overtaken_versions, greatest(max(behind), 0) AS lookback_micros
FROM table_names LEFT JOIN marked USING (table_name)
GROUP BY table_name
