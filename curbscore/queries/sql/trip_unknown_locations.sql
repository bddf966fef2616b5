SELECT role, location_id, count(*) AS trips, min(file_month) AS first_file,
    max(file_month) AS last_file,
    (location_id IN (SELECT location_id FROM taxi_zones)) IS TRUE AS in_zone_file
FROM (
    SELECT 'pickup' AS role, pulocationid AS location_id, file_month FROM taxi_trips
    UNION ALL SELECT 'dropoff', dolocationid, file_month FROM taxi_trips
) ANTI JOIN locations USING (location_id)
WHERE location_id IS NOT NULL GROUP BY role, location_id
