WITH days AS (
    SELECT location_id, pickup::DATE AS day, sum(points)::BIGINT AS score
    FROM complete_trips GROUP BY ALL
)
SELECT d.location_id, d.day, d.score,
    (sum(e.score) FILTER (d.day - e.day < 7))::BIGINT AS score_7d,
    sum(e.score)::BIGINT AS score_28d,
    score_7d / nullif(sum(e.score) FILTER (d.day - e.day BETWEEN 7 AND 13), 0) - 1 AS growth
FROM days d JOIN days e ON e.location_id = d.location_id AND d.day - e.day BETWEEN 0 AND 27
GROUP BY 1, 2, 3
