SELECT window_end,
    (row_number() OVER (PARTITION BY window_end ORDER BY sum(points) DESC, location_id))::INT
        AS position,
    location_id, sum(points)::BIGINT AS score
FROM (
    SELECT *, date_trunc('hour', pickup) + to_hours(unnest([1, 2, 3])) AS window_end
    FROM complete_trips
) GROUP BY window_end, location_id QUALIFY position <= 3
