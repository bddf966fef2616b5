SELECT location_id, event_time, crime_ky_cd,
    CASE WHEN crime_ky_cd IS NOT NULL
        THEN left(min(min(ofns_desc)) OVER (PARTITION BY crime_ky_cd), 200) END
            AS crime_description,
    count(*) AS score
FROM matches GROUP BY location_id, event_time, crime_ky_cd
