WITH cells AS (
    SELECT location_id, trunc(latitude * 10000) AS lat_e4, trunc(longitude * 10000) AS lon_e4
    FROM loaded_locations
), arrest_totals AS (
    SELECT location_id, count(DISTINCT (event_time, crime_ky_cd)) AS n, count(*) AS score
    FROM history JOIN cells USING (lat_e4, lon_e4) WHERE event_time IS NOT NULL GROUP BY ALL
), trip_totals AS (
    SELECT location_id, count(*) AS n, sum("count")::BIGINT AS trips, sum(score)::BIGINT AS score
    FROM trip_scores GROUP BY ALL
), accident_totals AS (
    SELECT location_id, count(*) AS n, sum(length(left(accident_description, 200)))::BIGINT AS chars
    FROM accidents JOIN cells
        ON lat_e4 = trunc(latitude * 10000) AND lon_e4 = trunc(longitude * 10000)
    WHERE event_time IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180 GROUP BY ALL
)
SELECT location_id, l.location_id IS NOT NULL AS known, nullif(detail, '') AS detail,
    coalesce(a.n, 0) AS arrest_rows, coalesce(a.score, 0) AS arrest_score,
    coalesce(t.n, 0) AS trip_rows, coalesce(t.trips, 0) AS trips,
    coalesce(t.score, 0) AS usage_score, coalesce(c.n, 0) AS accident_rows,
    coalesce(c.chars, 0) AS accident_chars
FROM loaded_locations l
FULL JOIN arrest_totals a USING (location_id) FULL JOIN trip_totals t USING (location_id)
FULL JOIN accident_totals c USING (location_id)
