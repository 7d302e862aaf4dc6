WITH $csv_cells,
firsts AS (
    SELECT * FROM judged WHERE fault IS NULL
    QUALIFY key IS NULL OR record_id = min(record_id) OVER (PARTITION BY export_no, table_name, key)
),
links AS (
    SELECT c.record_id, p.record_id AS parent_id
    FROM cells c
    LEFT JOIN firsts p ON p.export_no = c.export_no AND p.table_name = c.parent_table AND p.key[1] = c.field
    WHERE c.parent_table IS NOT NULL AND c.field IS NOT NULL
),
orphans AS (
    SELECT record_id FROM links
    WHERE parent_id IS NULL OR parent_id IN (SELECT record_id FROM links WHERE parent_id IS NULL)
),
verdicts AS (
    SELECT record_id, export_no, table_name,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN record_id NOT IN (SELECT record_id FROM firsts) THEN 'duplicate_key'
                WHEN record_id IN (SELECT record_id FROM orphans) THEN 'missing_parent' END AS reason,
           raw_text
    FROM judged
)
SELECT * FROM verdicts WHERE reason IS NOT NULL
