WITH ends AS (
    SELECT unnest([pulocationid, dolocationid]) AS location_id,
        date_trunc('hour', unnest([pickup, dropoff])) AS hour_start, unnest([-1, 1]) AS change
    FROM short_trips WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL AND seconds > 0
)
SELECT location_id, hour_start, count(*) FILTER (change < 0) AS departures,
    count(*) FILTER (change > 0) AS arrivals,
    (sum(sum(change)) OVER (PARTITION BY location_id, hour_start::DATE ORDER BY hour_start))::BIGINT
        AS balance
FROM ends GROUP BY 1, 2
