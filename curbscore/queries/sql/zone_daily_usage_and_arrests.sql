SELECT location_id, day, count(points) AS trips, coalesce(sum(points), 0)::BIGINT AS usage_score,
    count(*) - count(points) AS arrests
FROM (
    SELECT location_id, pickup::DATE AS day, points FROM complete_trips
    UNION ALL
    SELECT zone_id, event_time::DATE, NULL
    FROM history JOIN point_zones USING (latitude, longitude) WHERE event_time IS NOT NULL
) GROUP BY ALL
