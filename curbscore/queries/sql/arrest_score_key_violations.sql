SELECT location_id, event_time, crime_ky_cd, count(DISTINCT [published_at]) AS loads,
    count(*) AS score
FROM arrest_versions JOIN location_cells USING (lat_e4, lon_e4)
WHERE event_time IS NOT NULL AND crime_ky_cd IS NOT NULL GROUP BY ALL HAVING loads > 1
