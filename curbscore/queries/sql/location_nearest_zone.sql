SELECT location_id, zone_id, distance_m
FROM locations LEFT JOIN point_zones ON latitude = geometry.y AND longitude = geometry.x
