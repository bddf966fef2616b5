SELECT ky_cd AS crime_ky_cd, min(ofns_desc) AS crime_description,
    count(DISTINCT ofns_desc) AS spellings, count(*) AS arrests
FROM arrests WHERE ky_cd IS NOT NULL GROUP BY ALL
