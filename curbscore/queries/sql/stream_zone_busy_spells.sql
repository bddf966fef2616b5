WITH gaps AS (
    SELECT location_id, pickup, points,
        pickup > lag(pickup) OVER (PARTITION BY location_id ORDER BY pickup) + INTERVAL 15 MINUTE
            AS after_gap
    FROM complete_trips
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY location_id ORDER BY pickup) AS spell
    FROM gaps
)
SELECT location_id, min(pickup) AS spell_start, max(pickup) AS spell_end, count(*) AS trips,
    sum(points)::BIGINT AS score
FROM numbered GROUP BY location_id, spell HAVING count(*) >= 3
