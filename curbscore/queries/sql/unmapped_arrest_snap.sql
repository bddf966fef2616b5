WITH unmapped AS (
    SELECT DISTINCT arrest_key, latitude, longitude
    FROM history SEMI JOIN unmapped_cells USING (lat_e4, lon_e4)
), nearest AS (
    SELECT arrest_key, location_id,
        2 * 6371000 * asin(sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * pow(sin(radians(b.longitude - a.longitude) / 2), 2))) AS distance_m
    FROM unmapped a JOIN location_cells b
        ON b.latitude BETWEEN a.latitude - 0.001 AND a.latitude + 0.001
    QUALIFY row_number() OVER (PARTITION BY arrest_key ORDER BY distance_m, location_id) = 1
        AND distance_m <= 50
)
SELECT arrest_key, location_id, distance_m FROM unmapped LEFT JOIN nearest USING (arrest_key)
