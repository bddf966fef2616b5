SELECT location_id, event_time, count(*) AS "count", sum(points)::BIGINT AS score, status
FROM (
    SELECT *, CASE WHEN event_time < date_trunc('month', file_month) THEN 'late'
        WHEN event_time < date_trunc('month', max(file_month) OVER ()) THEN 'closed'
        ELSE 'open' END AS status
    FROM complete_trips
) GROUP BY ALL
