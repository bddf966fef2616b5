SELECT borough, month,
    (row_number() OVER (PARTITION BY borough, month ORDER BY score DESC, location_id))::INT
        AS position,
    location_id, score, score / nullif(sum(score) OVER (PARTITION BY borough, month), 0) AS share
FROM (
    SELECT borough, date_trunc('month', pickup)::DATE AS month, location_id,
        sum(points)::BIGINT AS score
    FROM complete_trips JOIN boroughs USING (location_id) WHERE borough IS NOT NULL GROUP BY ALL
) QUALIFY position <= 5
