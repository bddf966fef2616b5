SELECT *, 4326 AS srid FROM loaded_locations
