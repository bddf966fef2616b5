SELECT lat_e4, lon_e4, location_ids, count(arrest_key) AS arrests,
    count(arrest_key) * (len(location_ids) - 1) AS excess
FROM (
    SELECT lat_e4, lon_e4, list_sort(list(location_id)) AS location_ids
    FROM location_cells GROUP BY ALL HAVING count(*) > 1
) LEFT JOIN history USING (lat_e4, lon_e4)
GROUP BY lat_e4, lon_e4, location_ids
