WITH coded AS (
    SELECT DISTINCT arrest_key, pd_cd, ky_cd FROM arrests
), best AS (
    SELECT pd_cd, ky_cd AS proposed_ky_cd, count(*) AS votes,
        count(*) / sum(count(*)) OVER (PARTITION BY pd_cd) AS confidence
    FROM coded WHERE ky_cd IS NOT NULL GROUP BY pd_cd, ky_cd
    QUALIFY row_number() OVER (PARTITION BY pd_cd ORDER BY votes DESC, ky_cd) = 1
)
SELECT arrest_key, pd_cd, proposed_ky_cd, coalesce(votes, 0) AS support, confidence
FROM coded LEFT JOIN best USING (pd_cd) WHERE ky_cd IS NULL
