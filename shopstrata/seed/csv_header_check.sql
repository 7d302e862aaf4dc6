WITH $csv_cells,
files AS (
    SELECT export_no, table_name, file_no, count(*) FILTER (record_no <> 0) AS data_records,
           first(raw_text ORDER BY record_id) FILTER (record_no = 0) AS header,
           list_transform(first(fields ORDER BY record_id) FILTER (record_no = 0), lambda n: coalesce(n, '')) AS found
    FROM tokenised GROUP BY export_no, table_name, file_no
),
headers AS (SELECT table_name, list(column_name ORDER BY place) AS wanted FROM declared GROUP BY ALL)
SELECT export_no, table_name, file_no, coalesce(starts_with(header, chr(65279)), false) AS has_bom,
       CASE WHEN header IS NULL THEN 'missing'
            WHEN found IS NULL THEN 'malformed'
            WHEN found = wanted THEN 'match'
            WHEN wanted = list_transform(
                found, lambda n: translate(n, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            ) THEN 'case_differs'
            WHEN list_sort(found) = list_sort(wanted) THEN 'reordered'
            ELSE 'mismatch' END AS verdict,
       if(found IS NULL, NULL, list_position(
           list_transform(list_zip(found, wanted), lambda pair: pair[1] IS DISTINCT FROM pair[2]), true
       ))::INT AS first_difference,
       data_records
FROM files JOIN headers USING (table_name)
