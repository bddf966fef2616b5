SELECT location_id, date_trunc('hour', pickup) AS event_time,
    TRY_CAST(sum(distance_100) // (100 * count(*)) AS INT) AS distance_avg,
    TRY_CAST(sum(passengers_100) // (100 * count(*)) AS INT) AS psg_count_avg,
    TRY_CAST(sum(amount_100) // (100 * count(*)) AS INT) AS amount_avg,
    count(*) AS "count", sum(points)::BIGINT AS score
FROM complete_trips GROUP BY 1, 2
