WITH near AS (
    SELECT a.location_id, b.ky_cd
    FROM location_cells a JOIN (FROM history WHERE on_earth) b
        ON b.latitude BETWEEN a.latitude - 0.001 AND a.latitude + 0.001
    WHERE 2 * 6371000 * asin(sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * pow(sin(radians(b.longitude - a.longitude) / 2), 2))) <= 100
)
SELECT l.location_id, count(near.location_id) AS arrests, count(DISTINCT ky_cd) AS offence_codes
FROM location_cells l LEFT JOIN near USING (location_id) GROUP BY ALL
