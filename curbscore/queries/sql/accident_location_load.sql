SELECT location_id, event_time, accident_type, left(accident_description, 200)
    AS accident_description
FROM accidents a JOIN location_cells
    ON lat_e4 = trunc(a.latitude * 10000) AND lon_e4 = trunc(a.longitude * 10000)
WHERE event_time IS NOT NULL AND abs(a.latitude) <= 90 AND abs(a.longitude) <= 180
