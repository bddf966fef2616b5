WITH instants AS (
    SELECT location_id, time, count(*) FILTER (change > 0) AS starts,
        sum(sum(change)) OVER (PARTITION BY location_id ORDER BY time) AS under_way
    FROM (
        SELECT pulocationid AS location_id, unnest([pickup, dropoff]) AS time,
            unnest([1, -1]) AS change
        FROM short_trips WHERE pulocationid IS NOT NULL AND seconds > 0 AND seconds <= 10800
    ) GROUP BY 1, 2
)
SELECT location_id, sum(starts)::BIGINT AS trips, max(under_way)::BIGINT AS peak,
    first(time ORDER BY under_way DESC, time) AS peak_time
FROM instants GROUP BY ALL
