WITH RECURSIVE hot AS (
    SELECT *, row_number() OVER (ORDER BY lat_e3, lon_e3) AS id
    FROM blocks WHERE arrests >= (SELECT avg(arrests) FROM blocks)
), touches AS (
    SELECT a.id, b.id AS other FROM hot a JOIN hot b
        ON b.lat_e3 BETWEEN a.lat_e3 - 1 AND a.lat_e3 + 1 AND abs(a.lon_e3 - b.lon_e3) <= 1
), reached AS (
    SELECT id, id AS origin FROM hot
    UNION
    SELECT other, origin FROM reached JOIN touches USING (id) WHERE origin < other
)
SELECT h.lat_e3, h.lon_e3, h.arrests, f.lat_e3 AS area_lat_e3, f.lon_e3 AS area_lon_e3,
    count(*) OVER (PARTITION BY area) AS area_blocks,
    (sum(h.arrests) OVER (PARTITION BY area))::BIGINT AS area_arrests
FROM hot h JOIN (SELECT id, min(origin) AS area FROM reached GROUP BY id) USING (id)
JOIN hot f ON f.id = area
