SELECT g.location_id, (slot // 24 + 1)::INT AS weekday, (slot % 24)::INT AS hour,
    count(points) AS trips, coalesce(sum(points), 0)::BIGINT AS score,
    score / nullif(sum(score) OVER (PARTITION BY g.location_id), 0) AS share
FROM (
    SELECT location_id, unnest(range(168)) AS slot
    FROM (SELECT DISTINCT location_id FROM complete_trips)
) g LEFT JOIN complete_trips t
    ON t.location_id = g.location_id AND (isodow(event_time) - 1) * 24 + hour(event_time) = slot
GROUP BY g.location_id, slot
