SELECT location_id, event_time, crime_ky_cd, count(*) FILTER (is_old) AS old_score,
    count(*) FILTER (is_new) AS new_score,
    CASE WHEN old_score = 0 THEN 'insert' WHEN new_score = 0 THEN 'delete' ELSE 'update' END
        AS action
FROM (
    SELECT *, true AS is_old, arrest_key NOT IN (SELECT arrest_key FROM arrest_updates) AS is_new
    FROM history
    UNION ALL
    SELECT *, false, true FROM latest_updates
) JOIN location_cells USING (lat_e4, lon_e4)
WHERE event_time IS NOT NULL
GROUP BY location_id, event_time, crime_ky_cd HAVING old_score <> new_score
