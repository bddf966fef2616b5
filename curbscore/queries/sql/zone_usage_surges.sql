SELECT s.location_id, s.event_time, s.score, coalesce(sum(o.score), 0) / 4 AS baseline
FROM (SELECT *, event_time + to_days(unnest([-14, -7, 7, 14])) AS other FROM trip_scores) s
LEFT JOIN trip_scores o ON o.location_id = s.location_id AND o.event_time = s.other
GROUP BY 1, 2, 3 HAVING s.score >= 10 AND s.score >= 3 * baseline
