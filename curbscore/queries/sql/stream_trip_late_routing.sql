SELECT file_month,
    CASE WHEN pickup < file_month - INTERVAL 2 HOUR THEN 'late'
        WHEN pickup >= file_month + INTERVAL 1 MONTH THEN 'future' ELSE 'on_time' END AS route,
    location_id, count(*) AS trips, sum(points)::BIGINT AS score
FROM complete_trips GROUP BY ALL
UNION ALL
SELECT file_month, 'incomplete', pulocationid, count(*), NULL
FROM (
    SELECT file_month, pulocationid FROM taxi_trips
    EXCEPT ALL SELECT file_month, pulocationid FROM complete_trips
) GROUP BY file_month, pulocationid
