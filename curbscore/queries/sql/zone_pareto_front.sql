WITH candidates AS (
    SELECT month, location_id, usage_score, coalesce(arrests, 0) AS arrests
    FROM (
        SELECT date_trunc('month', pickup)::DATE AS month, location_id,
            sum(points)::BIGINT AS usage_score
        FROM complete_trips SEMI JOIN usable_zones USING (location_id) GROUP BY ALL
    ) LEFT JOIN (
        SELECT date_trunc('month', event_time)::DATE AS month, zone_id AS location_id,
            count(*) AS arrests
        FROM history JOIN point_zones USING (latitude, longitude) GROUP BY ALL
    ) USING (month, location_id)
)
SELECT * FROM candidates c WHERE NOT EXISTS (
    FROM candidates o
    WHERE o.month = c.month AND o.usage_score >= c.usage_score AND o.arrests <= c.arrests
        AND (o.usage_score > c.usage_score OR o.arrests < c.arrests)
)
