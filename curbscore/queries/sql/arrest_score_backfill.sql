SELECT new_id AS location_id, event_time, crime_ky_cd, count(*) AS score
FROM history JOIN unmapped_cells USING (lat_e4, lon_e4)
WHERE event_time IS NOT NULL GROUP BY ALL
