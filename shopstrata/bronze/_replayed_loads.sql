-- Cursor loads at the moments in schedule(load_id, moment, lookback).
$all_versions,
held AS (
    SELECT DISTINCT ON (load_id, table_name, row_key) *
    FROM schedule JOIN all_versions ON committed_at <= moment
    ORDER BY updated_at DESC
),
watermarks AS (
    SELECT n.table_name, s.load_id,
           (SELECT max(updated_at) FROM held h
            WHERE h.table_name = n.table_name AND h.load_id < s.load_id) AS cursor_from,
           (SELECT max(updated_at) FROM held h
            WHERE h.table_name = n.table_name AND h.load_id <= s.load_id) AS cursor_to
    FROM table_names n, schedule s
),
extracted AS (
    SELECT *, load_id = min(load_id) OVER (PARTITION BY table_name, row_key, updated_at) AS is_new
    FROM held JOIN watermarks USING (table_name, load_id)
    WHERE cursor_from IS NULL OR updated_at >= cursor_from - lookback
),
bronze AS (SELECT table_name, row_key, updated_at, load_id FROM extracted WHERE is_new),
load_report AS (
    SELECT table_name, load_id::BIGINT AS load_id, w.cursor_from, w.cursor_to,
           count(row_key) AS rows_read,
           count(*) FILTER (is_new) AS rows_new,
           count(*) FILTER (is_new AND updated_at < w.cursor_from) AS rows_recovered,
           (sum(count(*) FILTER (is_new)) OVER (PARTITION BY table_name ORDER BY load_id))::BIGINT AS bronze_rows
    FROM watermarks w LEFT JOIN extracted USING (table_name, load_id)
    GROUP BY table_name, load_id, w.cursor_from, w.cursor_to
)
