WITH routes AS (
    SELECT pulocationid AS origin_id, dolocationid AS destination_id, count(*) AS short_trips,
        median(seconds) FILTER (seconds > 0) AS median_seconds
    FROM short_trips GROUP BY ALL
)
SELECT r.origin_id, r.destination_id, count(*) AS trips, r.short_trips,
    coalesce(back.short_trips, 0) AS return_trips, r.median_seconds
FROM routes r
JOIN taxi_trips ON pulocationid = r.origin_id AND dolocationid = r.destination_id
LEFT JOIN routes back ON back.origin_id = r.destination_id AND back.destination_id = r.origin_id
GROUP BY ALL
