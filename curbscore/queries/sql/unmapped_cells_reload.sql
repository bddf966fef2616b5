SELECT * FROM loaded_zones
UNION ALL
SELECT row_number() OVER (ORDER BY lat_e4, lon_e4)
    + (SELECT greatest(max(location_id), 500) FROM loaded_zones),
    'location name', longitude, latitude
FROM unmapped_cells
