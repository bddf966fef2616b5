SELECT ['borough_month', 'borough', 'month', 'all'][grouping(borough, month) + 1] AS level,
    borough, month, count(*) AS trips, sum(points)::BIGINT AS score,
    count(DISTINCT location_id) AS locations, sum(points) / count(*) AS score_per_trip
FROM (SELECT *, date_trunc('month', pickup)::DATE AS month FROM complete_trips)
LEFT JOIN boroughs USING (location_id)
GROUP BY CUBE (borough, month) HAVING count(*) > 0
