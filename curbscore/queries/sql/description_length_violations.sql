SELECT source, record_id, length(text)::INT AS n_chars, substr(text, 201) AS overflow,
    count(*) AS copies
FROM (
    SELECT 'arrests' AS source, arrest_key AS record_id, ofns_desc AS text FROM arrests
    UNION ALL SELECT 'accidents', accident_id, accident_description FROM accidents
) WHERE length(text) > 200 GROUP BY ALL
