WITH arrest_totals AS (
    SELECT location_id, count(DISTINCT (event_time, crime_ky_cd)) AS n, count(*) AS score
    FROM history JOIN loaded_locations l
        ON lat_e4 = trunc(l.latitude * 10000) AND lon_e4 = trunc(l.longitude * 10000)
    WHERE event_time IS NOT NULL GROUP BY ALL
), trip_totals AS (
    SELECT location_id, count(*) AS n, sum("count")::BIGINT AS trips, sum(score)::BIGINT AS score
    FROM trip_scores GROUP BY ALL
)
SELECT location_id, l.location_id IS NOT NULL AS known, detail, coalesce(a.n, 0) AS arrest_rows,
    coalesce(a.score, 0) AS arrest_score, coalesce(t.n, 0) AS trip_rows,
    coalesce(t.trips, 0) AS trips, coalesce(t.score, 0) AS usage_score
FROM loaded_locations l
FULL JOIN arrest_totals a USING (location_id) FULL JOIN trip_totals t USING (location_id)
