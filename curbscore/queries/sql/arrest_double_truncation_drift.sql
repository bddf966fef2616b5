WITH cuts AS (
    SELECT [lat_e4 / 10000, lon_e4 / 10000] AS once,
        [trunc(c * 10000) / 10000 FOR c IN once] AS twice
    FROM history WHERE on_earth
), places AS (
    SELECT location_id, [lat_e4 / 10000, lon_e4 / 10000] AS point FROM location_cells
)
SELECT location_id, (SELECT count(*) FROM cuts WHERE once = point) AS matched_once,
    (SELECT count(*) FROM cuts WHERE twice = point) AS matched_twice,
    (SELECT count(*) FROM cuts WHERE once = point AND twice = point) AS matched_both
FROM places
