WITH stored AS (
    SELECT location_id, detail, geometry.x AS longitude, geometry.y AS latitude FROM locations
), changed AS (
    FROM loaded_zones EXCEPT FROM stored
)
SELECT *, if(location_id IN (SELECT location_id FROM stored), 'update', 'insert') AS action
FROM changed
UNION ALL
SELECT *, 'keep' FROM stored ANTI JOIN changed USING (location_id)
