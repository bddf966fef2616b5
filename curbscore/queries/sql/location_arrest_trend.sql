WITH days AS (
    SELECT location_id, event_time::DATE AS day, count(*) AS arrests,
        day - lag(day) OVER (PARTITION BY location_id ORDER BY day) AS gap
    FROM matches GROUP BY 1, 2
), years AS (
    SELECT location_id, year(day)::INT AS year, sum(arrests)::BIGINT AS arrests,
        count(*)::INT AS arrest_days, max(gap)::INT AS longest_gap
    FROM days GROUP BY ALL
)
SELECT y.location_id, y.year, y.arrests, y.arrests - coalesce(p.arrests, 0) AS change,
    y.arrest_days, y.longest_gap
FROM years y LEFT JOIN years p ON p.location_id = y.location_id AND p.year = y.year - 1
