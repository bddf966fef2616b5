WITH rated AS (
    SELECT location_id, coalesce(sum(points), 0)::BIGINT AS usage_score,
        count(*) - count(points) AS arrests,
        rank() OVER (ORDER BY usage_score) - rank() OVER (ORDER BY arrests) AS merit
    FROM (
        SELECT location_id, points FROM complete_trips UNION ALL SELECT location_id,
        NULL FROM matches
    ) GROUP BY 1
)
SELECT *, rank() OVER (ORDER BY merit DESC) AS rank FROM rated
