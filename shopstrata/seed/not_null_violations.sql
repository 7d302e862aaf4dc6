WITH $csv_cells
SELECT record_id, column_name, export_no, table_name FROM cells WHERE required AND field IS NULL
