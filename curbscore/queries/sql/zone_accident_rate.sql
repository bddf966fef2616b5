SELECT location_id, hour(time)::INT AS hour, count(DISTINCT accident_id) AS accidents,
    count(*) - count(accident_id) AS pickups, 1000 * accidents / nullif(pickups, 0) AS rate
FROM (
    SELECT zone_id AS location_id, event_time AS time, accident_id
    FROM accidents JOIN point_zones USING (latitude, longitude)
    UNION ALL SELECT pulocationid, tpep_pickup_datetime, NULL FROM taxi_trips
) WHERE location_id IS NOT NULL AND time IS NOT NULL GROUP BY 1, 2
