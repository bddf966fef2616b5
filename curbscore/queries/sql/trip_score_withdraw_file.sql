WITH marked AS (
    SELECT *, file_month = (SELECT max(file_month) FROM taxi_trips) AS withdrawn FROM complete_trips
), remaining AS (
    SELECT location_id, event_time,
        TRY_CAST(sum(distance_100) // (100 * count(*)) AS INT) AS distance_avg,
        TRY_CAST(sum(passengers_100) // (100 * count(*)) AS INT) AS psg_count_avg,
        TRY_CAST(sum(amount_100) // (100 * count(*)) AS INT) AS amount_avg,
        count(*) AS "count", sum(points)::BIGINT AS score
    FROM marked WHERE NOT withdrawn GROUP BY ALL
)
SELECT location_id, event_time, distance_avg, psg_count_avg, amount_avg,
    coalesce(r."count", 0) AS "count", coalesce(r.score, 0) AS score,
    if(r."count" IS NULL, 'delete', 'update') AS action
FROM (SELECT DISTINCT location_id, event_time FROM marked WHERE withdrawn)
LEFT JOIN remaining r USING (location_id, event_time)
