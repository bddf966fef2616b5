WITH fields AS (
    SELECT file_name, line_no, len(f) AS width, generate_subscripts(f, 1) - 1 AS position,
        unnest(f) AS text
    FROM (SELECT *, string_split(line, ',') AS f FROM trip_lines WHERE line_no = 1 OR line <> '')
)
SELECT h.file_name, h.position::INT AS position, h.text AS column_name,
    CASE WHEN bool_and(regexp_full_match(v.text, '-?\d+')) FILTER (v.text <> '') THEN 'integer'
        WHEN bool_and(regexp_full_match(v.text, '-?\d+(\.\d+)?')) FILTER (v.text <> '')
            THEN 'double'
        WHEN bool_and(length(v.text) = 19 AND (TRY_CAST(v.text
            AS TIMESTAMP)::VARCHAR = v.text) IS TRUE)
            FILTER (v.text <> '') THEN 'timestamp'
        ELSE 'string' END AS inferred_type,
    count(*) FILTER (v.text = '') AS n_empty, count(*) FILTER (v.text <> '') AS n_values
FROM (FROM fields WHERE line_no = 1) h
LEFT JOIN (FROM fields WHERE line_no <> 1) v USING (file_name, width, position)
GROUP BY 1, 2, 3
