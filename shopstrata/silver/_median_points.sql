$current_rows,
median_points AS (
    SELECT geolocation_zip_code_prefix, count(*) AS valid_points, median(geolocation_lat) AS lat,
           median(geolocation_lng) AS lng
    FROM current_geolocation WHERE abs(geolocation_lat) <= 90 AND abs(geolocation_lng) <= 180
    GROUP BY ALL
)
