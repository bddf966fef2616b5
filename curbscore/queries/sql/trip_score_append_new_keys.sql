SELECT location_id, event_time,
    TRY_CAST(sum(distance_100) // (100 * count(*)) AS INT) AS distance_avg,
    TRY_CAST(sum(passengers_100) // (100 * count(*)) AS INT) AS psg_count_avg,
    TRY_CAST(sum(amount_100) // (100 * count(*)) AS INT) AS amount_avg,
    count(*) AS "count", sum(points)::BIGINT AS score,
    file_month, any_value(all_trips) - count(*) AS refused_trips
FROM (
    SELECT *, count(*) OVER hour AS all_trips FROM complete_trips
    WINDOW hour AS (PARTITION BY location_id, event_time)
    QUALIFY file_month = min(file_month) OVER hour
)
GROUP BY location_id, event_time, file_month
