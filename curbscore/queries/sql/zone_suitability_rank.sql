WITH totals AS (
    SELECT z.location_id,
        (SELECT coalesce(sum(points), 0)::BIGINT FROM complete_trips t
            WHERE t.location_id = z.location_id) AS usage_score,
        (SELECT count(*) FROM arrests JOIN point_zones USING (latitude, longitude)
            WHERE zone_id = z.location_id) AS arrests,
        (SELECT count(DISTINCT accident_id) FROM accidents JOIN point_zones USING (latitude,
        longitude)
            WHERE zone_id = z.location_id) AS accidents
    FROM (SELECT DISTINCT location_id FROM usable_zones) z
), rated AS (
    SELECT *, 2 * rank() OVER (ORDER BY usage_score) - rank() OVER (ORDER BY arrests)
        - rank() OVER (ORDER BY accidents) AS merit
    FROM totals
)
SELECT *, rank() OVER (ORDER BY merit DESC) AS rank FROM rated
