SELECT location_id,
    (row_number() OVER (PARTITION BY location_id ORDER BY arrests DESC, crime_ky_cd))::INT
        AS position,
    crime_ky_cd, arrests, share
FROM (
    SELECT location_id, crime_ky_cd, count(*) AS arrests,
        count(*) / sum(count(*)) OVER (PARTITION BY location_id) AS share
    FROM matches GROUP BY 1, 2
) WHERE crime_ky_cd IS NOT NULL QUALIFY position <= 3
