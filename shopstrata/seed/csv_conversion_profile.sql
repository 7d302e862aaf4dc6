WITH $csv_cells
SELECT export_no, table_name, column_name, count(*) - count(field) AS null_fields, count(value) AS converted,
       count(field) - count(value) AS failed,
       if(kind IN ('double', 'time'), NULL, coalesce(sum(TRY_CAST(value AS DECIMAL(28, 2))), 0)) AS total
FROM cells WHERE kind <> ''
GROUP BY export_no, table_name, column_name, kind
