SELECT arrest_key, arrest_date, pd_cd, pd_desc, ky_cd, ofns_desc, latitude, longitude,
    if(arrest_key IN (SELECT arrest_key FROM arrests), 'corrected', 'new') AS origin, published_at
FROM latest_updates
UNION ALL
SELECT DISTINCT *, 'history', NULL FROM arrests ANTI JOIN arrest_updates USING (arrest_key)
