WITH $csv_cells
SELECT export_no, table_name, key[1] AS key_1, coalesce(key[2], '') AS key_2, count(*) AS records,
       count(DISTINCT content) AS variants, min(record_id) AS first_record_id
FROM judged WHERE list_count(key) = len(key)
GROUP BY ALL HAVING count(*) > 1
