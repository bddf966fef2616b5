WITH types AS (
    SELECT column_name, CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
        WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS data_type
    FROM (DESCRIBE taxi_trips)
), filled AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM taxi_trips) ON COLUMNS(*)
        INTO NAME column_name VALUE text
), numbers AS (
    SELECT *, CASE WHEN data_type IN ('int', 'bigint', 'double') THEN text::DOUBLE END AS number
    FROM types LEFT JOIN filled USING (column_name)
)
SELECT column_name, data_type, (SELECT count(*) FROM taxi_trips) AS n_rows,
    (SELECT count(*) FROM taxi_trips) - count(text) AS nulls,
    count(*) FILTER (isnan(number)) AS nans,
    min(number) FILTER (isfinite(number)) AS min_value,
    max(number) FILTER (isfinite(number)) AS max_value
FROM numbers GROUP BY column_name, data_type
