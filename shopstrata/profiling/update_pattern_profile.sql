WITH $all_versions,
paired AS (
    SELECT table_name, whole_row AS later,
           lag(whole_row) OVER (PARTITION BY table_name, row_key ORDER BY updated_at) AS earlier
    FROM all_rows
)
SELECT table_name,
       array_to_string(list_filter(
           json_keys(later)[:-3],
           lambda name: regexp_replace(later -> name, '^-0\.0$', '0.0')
                        <> regexp_replace(earlier -> name, '^-0\.0$', '0.0')
       ), ',') AS changed_columns,
       count(*) AS updates
FROM paired WHERE earlier IS NOT NULL
GROUP BY ALL
