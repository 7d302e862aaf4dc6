WITH $current_rows,
sliced AS (
    SELECT *, 1 + 4 * (row_number() OVER (ORDER BY updated_at, geolocation_id) - 1) // count(*) OVER () AS slice_no
    FROM current_geolocation
)
SELECT slice_no::INT AS slice_no, count(*) AS row_count, max(updated_at) AS last_updated_at,
       last(geolocation_id ORDER BY updated_at, geolocation_id) AS last_id,
       count(DISTINCT geolocation_zip_code_prefix) AS zip_prefixes
FROM sliced GROUP BY ALL
