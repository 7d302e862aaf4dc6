WITH $csv_cells,
usable AS (
    SELECT DISTINCT ON (export_no, table_name, key) * FROM judged
    WHERE coalesce(fault, '') NOT IN ('malformed', 'bad_value') AND list_count(key) = len(key)
    ORDER BY record_id
),
pairs AS (
    SELECT table_name, key, a.vals AS earlier, b.vals AS later
    FROM (FROM usable WHERE export_no = 1) a FULL JOIN (FROM usable WHERE export_no = 2) b USING (table_name, key)
    WHERE a.vals IS DISTINCT FROM b.vals
)
SELECT table_name, key[1] AS key_1, coalesce(key[2], '') AS key_2,
       CASE WHEN earlier IS NULL THEN 'inserted' WHEN later IS NULL THEN 'deleted' ELSE 'changed' END AS change,
       string_agg(column_name, ',' ORDER BY place)
           FILTER (earlier IS NOT NULL AND later IS NOT NULL AND earlier[place] IS DISTINCT FROM later[place])
           AS changed_columns
FROM pairs JOIN declared USING (table_name)
GROUP BY ALL
