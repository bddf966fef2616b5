SELECT location_id, detail, geometry.x AS longitude, geometry.y AS latitude, false AS added
FROM locations
UNION ALL
SELECT new_id, 'location name', longitude, latitude, true FROM unmapped_cells
