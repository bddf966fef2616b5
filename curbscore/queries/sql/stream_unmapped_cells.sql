SELECT lat_e4, lon_e4, min(published_at) AS first_seen, max(published_at) AS last_seen,
    count(DISTINCT arrest_key) AS arrests
FROM arrest_versions ANTI JOIN location_cells USING (lat_e4, lon_e4)
WHERE published_at IS NOT NULL AND on_earth GROUP BY ALL
