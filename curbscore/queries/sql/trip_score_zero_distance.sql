SELECT location_id, event_time, count(*) AS "count",
    sum(points + (trip_distance = 0)::INT)::BIGINT AS score,
    count(*) FILTER (trip_distance = 0) AS zero_trips
FROM complete_trips GROUP BY ALL
