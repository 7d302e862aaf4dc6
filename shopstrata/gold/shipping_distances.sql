WITH $median_points,
routes AS (
    SELECT seller_state, customer_state, freight_value,
           pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2) AS haversine
    FROM current_items
    JOIN current_orders USING (order_id) JOIN current_customers USING (customer_id)
    JOIN current_sellers USING (seller_id)
    LEFT JOIN median_points a ON a.geolocation_zip_code_prefix = seller_zip_code_prefix
    LEFT JOIN median_points b ON b.geolocation_zip_code_prefix = customer_zip_code_prefix
)
SELECT seller_state, customer_state, count(*) AS item_count, sum(freight_value)::DECIMAL(20, 2) AS freight,
       count(haversine) AS located_items, avg(2 * 6371 * atan2(sqrt(haversine), sqrt(abs(1 - haversine)))) AS mean_km
FROM routes GROUP BY ALL
