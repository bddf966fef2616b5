WITH kept AS (
    SELECT location_id, CASE WHEN location_id > 500 AND lat_e4 IS NOT NULL
        THEN min(location_id) OVER (PARTITION BY lat_e4, lon_e4) ELSE location_id END AS kept_id
    FROM locations LEFT JOIN location_cells USING (location_id)
), scores AS (
    SELECT location_id, count(*) AS n FROM matches GROUP BY ALL
), placed AS (
    SELECT location_id, count(*) AS n
    FROM accidents a JOIN location_cells
        ON lat_e4 = trunc(a.latitude * 10000) AND lon_e4 = trunc(a.longitude * 10000)
    WHERE event_time IS NOT NULL AND abs(a.latitude) <= 90 AND abs(a.longitude) <= 180 GROUP BY ALL
)
SELECT location_id, kept_id, coalesce(s.n, 0) AS old_score,
    if(kept_id = location_id, old_score, 0) AS new_score, coalesce(p.n, 0) AS old_accidents,
    if(kept_id = location_id, old_accidents, 0) AS new_accidents
FROM kept LEFT JOIN scores s USING (location_id) LEFT JOIN placed p USING (location_id)
