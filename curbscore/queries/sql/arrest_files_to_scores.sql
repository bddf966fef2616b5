SELECT location_id, try_strptime(arrest_date, '%m/%d/%Y') AS event_time, ky_cd AS crime_ky_cd,
    CASE WHEN ky_cd IS NOT NULL
        THEN left(min(min(ofns_desc)) OVER (PARTITION BY ky_cd), 200) END AS crime_description,
    count(*) AS score
FROM filed_arrests a JOIN location_cells
    ON lat_e4 = trunc(a.latitude * 10000) AND lon_e4 = trunc(a.longitude * 10000)
WHERE abs(a.latitude) <= 90 AND abs(a.longitude) <= 180 AND event_time IS NOT NULL
    AND regexp_full_match(arrest_date, '\d\d/\d\d/\d{4}') AND arrest_date NOT LIKE '%0000'
GROUP BY 1, 2, 3
