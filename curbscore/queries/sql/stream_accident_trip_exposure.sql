SELECT accident_id, zone_id AS location_id, event_time, count(pulocationid) AS trips,
    count(*) FILTER (trip_distance > 0 AND trip_distance < 2) AS short_trips
FROM (
    SELECT DISTINCT accident_id, zone_id, event_time
    FROM accidents JOIN point_zones USING (latitude, longitude) WHERE event_time IS NOT NULL
) LEFT JOIN taxi_trips ON pulocationid = zone_id AND tpep_pickup_datetime
    BETWEEN event_time - INTERVAL 30 MINUTE AND event_time + INTERVAL 30 MINUTE
GROUP BY ALL
