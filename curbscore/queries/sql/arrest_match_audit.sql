SELECT year(event_time)::INT AS year,
    CASE WHEN event_time IS NULL THEN 'bad_date'
        WHEN latitude IS NULL OR longitude IS NULL THEN 'no_point'
        WHEN NOT on_earth THEN 'bad_point'
        WHEN n IS NULL THEN 'unmapped' WHEN n = 1 THEN 'mapped' ELSE 'multiple' END AS outcome,
    count(*) AS arrests, coalesce(sum(n) FILTER (event_time IS NOT NULL), 0)::BIGINT AS matches
FROM history LEFT JOIN (
    SELECT lat_e4, lon_e4, count(*) AS n FROM location_cells GROUP BY ALL
) USING (lat_e4, lon_e4)
GROUP BY 1, 2
