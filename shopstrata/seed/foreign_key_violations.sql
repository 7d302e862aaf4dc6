WITH $csv_cells
SELECT record_id, column_name, export_no, table_name, parent_table, field AS missing_key
FROM cells c
WHERE parent_table IS NOT NULL AND field IS NOT NULL AND NOT EXISTS (
    FROM cells p WHERE p.is_key AND p.export_no = c.export_no AND p.table_name = c.parent_table AND p.field = c.field
)
