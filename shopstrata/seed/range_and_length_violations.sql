WITH $csv_cells
SELECT record_id, column_name, export_no, table_name, rule, field AS field_text FROM cells WHERE rule IS NOT NULL
