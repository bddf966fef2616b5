WITH parsed AS (
    SELECT file_name, line_no, TRY_CAST(f[1] AS INT) AS vendorid,
        TRY_CAST(f[4] AS INT) AS passenger_count,
        TRY_CAST(split_part(f[5], '.', 1) AS INT) AS trip_distance,
        TRY_CAST(f[8] AS INT) AS pulocationid, TRY_CAST(f[9] AS INT) AS dolocationid,
        TRY_CAST(split_part(f[17], '.', 1) AS INT) AS total_amount
    FROM (SELECT *, string_split(line, ',') AS f FROM trip_lines WHERE line_no <> 1)
    WHERE regexp_full_match(concat_ws(',', f[1], f[4], f[8], f[9], f[5], f[17]),
        '(-?\d+,){4}-?\d+(\.\d+)?,-?\d+(\.\d+)?')
)
SELECT * FROM parsed WHERE COLUMNS(*) IS NOT NULL
