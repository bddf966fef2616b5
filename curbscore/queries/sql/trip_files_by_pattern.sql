SELECT file_name, len(string_split(h.line, ','))::INT AS n_fields,
    count(*) FILTER (l.line_no > 1 AND l.line <> '') AS data_lines,
    count(*) FILTER (l.line <> ''
        AND len(string_split(l.line, ',')) <> len(string_split(h.line, ',')))
        AS misshapen_lines
FROM (
    SELECT file_name, line, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS line_no
    FROM trip_lines
) l JOIN (
    SELECT file_name, arg_min(line, line_no) AS line FROM trip_lines GROUP BY ALL
) h USING (file_name)
WHERE file_name GLOB 'trips_2019*.csv' OR file_name GLOB 'trips_2018-12*.csv'
GROUP BY 1, 2
