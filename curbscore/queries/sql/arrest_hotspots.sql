WITH around AS (
    SELECT a.lat_e3, a.lon_e3, a.arrests, sum(b.arrests)::BIGINT AS nearby, count(*) AS k,
        count(*) OVER () AS n, avg(a.arrests) OVER () AS m, stddev_pop(a.arrests) OVER () AS s
    FROM blocks a JOIN blocks b
        ON b.lat_e3 BETWEEN a.lat_e3 - 1 AND a.lat_e3 + 1 AND abs(a.lon_e3 - b.lon_e3) <= 1
    GROUP BY 1, 2, 3
)
SELECT lat_e3, lon_e3, arrests, nearby,
    CASE WHEN s > 0 AND k < n THEN (nearby - m * k) / (s * sqrt((n * k - k * k) / (n - 1))) END
        AS z_score,
    coalesce(z_score > 1.96, false) AS hot
FROM around
