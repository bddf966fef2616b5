-- Terms that every statement in this folder may use.
WITH complete_trips AS (
    SELECT *, pulocationid AS location_id, tpep_pickup_datetime AS pickup,
        date_trunc('hour', tpep_pickup_datetime + INTERVAL 30 MINUTE) AS event_time,
        (trip_distance <> 0 AND trip_distance < 2)::INT + (passenger_count > 1)::INT
            + (total_amount > 5)::INT AS points,
        -- Kept within a HUGEINT. Means of larger values are tested with hand-worked cases.
        round(least(greatest(trip_distance, -1e28), 1e28) * 100)::HUGEINT AS distance_100,
        passenger_count::HUGEINT * 100 AS passengers_100,
        round(least(greatest(total_amount, -1e28), 1e28) * 100)::HUGEINT AS amount_100
    FROM taxi_trips
    WHERE vendorid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL AND passenger_count IS NOT NULL
        AND isfinite(trip_distance) AND pulocationid IS NOT NULL AND isfinite(total_amount)
), trip_scores AS (
    SELECT location_id, event_time,
        TRY_CAST(sum(distance_100) // (100 * count(*)) AS INT) AS distance_avg,
        TRY_CAST(sum(passengers_100) // (100 * count(*)) AS INT) AS psg_count_avg,
        TRY_CAST(sum(amount_100) // (100 * count(*)) AS INT) AS amount_avg,
        count(*) AS "count", sum(points)::BIGINT AS score
    FROM complete_trips GROUP BY ALL
), short_trips AS (
    SELECT *, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff,
        (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 1e6 AS seconds
    FROM taxi_trips WHERE trip_distance > 0 AND trip_distance < 2
), location_cells AS (
    SELECT location_id, geometry.y AS latitude, geometry.x AS longitude,
        trunc(geometry.y * 10000)::INT AS lat_e4, trunc(geometry.x * 10000)::INT AS lon_e4
    FROM locations WHERE abs(geometry.y) <= 90 AND abs(geometry.x) <= 180
), arrest_versions AS (
    -- History rows have no published_at. Time and cell are null where they are unusable.
    SELECT *, ky_cd AS crime_ky_cd, abs(latitude) <= 90 AND abs(longitude) <= 180 AS on_earth,
        CASE WHEN regexp_full_match(arrest_date, '\d\d/\d\d/\d{4}') AND arrest_date NOT LIKE '%0000'
            THEN try_strptime(arrest_date, '%m/%d/%Y') END AS event_time,
        CASE WHEN on_earth THEN TRY_CAST(trunc(latitude * 10000) AS INT) END AS lat_e4,
        CASE WHEN on_earth THEN TRY_CAST(trunc(longitude * 10000) AS INT) END AS lon_e4
    FROM (FROM arrests UNION ALL BY NAME FROM arrest_updates)
), history AS (
    FROM arrest_versions WHERE published_at IS NULL
), latest_updates AS (
    FROM arrest_versions WHERE published_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY arrest_key
        ORDER BY published_at DESC, update_id DESC) = 1
), matches AS (
    SELECT location_id, event_time, crime_ky_cd, ofns_desc
    FROM history JOIN location_cells USING (lat_e4, lon_e4) WHERE event_time IS NOT NULL
), unmapped_cells AS (
    SELECT lat_e4, lon_e4, min(latitude) AS latitude, min(longitude) AS longitude,
        count(*) AS arrests,
        row_number() OVER (ORDER BY lat_e4, lon_e4)
            + (SELECT greatest(max(location_id), 500) FROM locations) AS new_id
    FROM history ANTI JOIN location_cells USING (lat_e4, lon_e4)
    WHERE on_earth GROUP BY lat_e4, lon_e4
), blocks AS (
    SELECT floor(latitude * 1000)::INT AS lat_e3, floor(longitude * 1000)::INT AS lon_e3,
        count(*) AS arrests
    FROM history WHERE on_earth GROUP BY ALL
), usable_zones AS (
    FROM taxi_zones WHERE location_id IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
), loaded_zones AS (
    SELECT location_id, borough AS detail, trunc(longitude * 10000) / 10000 AS longitude,
        trunc(latitude * 10000) / 10000 AS latitude
    FROM usable_zones QUALIFY row_id = min(row_id) OVER (PARTITION BY location_id)
), loaded_locations AS (
    FROM loaded_zones
    UNION ALL
    SELECT row_number() OVER (ORDER BY row_id)
        + (SELECT greatest(max(location_id), 500) FROM loaded_zones),
        'location name', longitude, latitude
    FROM crime_points WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
), boroughs AS (
    SELECT location_id, borough
    FROM taxi_zones QUALIFY row_id = min(row_id) OVER (PARTITION BY location_id)
), point_zones AS (
    -- The nearest zone of every position in any table, by trying all pairs.
    SELECT a.latitude, a.longitude, b.location_id AS zone_id,
        2 * 6371000 * asin(sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * pow(sin(radians(b.longitude - a.longitude) / 2), 2))) AS distance_m
    FROM (SELECT latitude, longitude FROM arrests UNION SELECT latitude, longitude FROM accidents
        UNION SELECT latitude, longitude FROM location_cells) a
    JOIN usable_zones b ON abs(a.latitude - b.latitude) < 0.02
    WHERE abs(a.latitude) <= 90 AND abs(a.longitude) <= 180
    QUALIFY row_number() OVER (PARTITION BY a.latitude, a.longitude
        ORDER BY distance_m, zone_id) = 1
        AND distance_m <= 2000
), trip_fields AS (
    -- Each line of the right length, with a map from lower-case header name to field.
    SELECT file_name, line_no, map_from_entries(
        [(n, nullif(fields[list_position(names, n)], '')) FOR n IN list_distinct(names)]) AS f
    FROM (
        SELECT l.*, string_split(l.line, ',') AS fields, string_split(lower(h.line), ',') AS names
        FROM trip_lines l JOIN trip_lines h ON h.file_name = l.file_name AND h.line_no = 1
    ) WHERE line_no <> 1 AND line <> '' AND len(fields) = len(names)
), arrest_splits AS (
    SELECT file_name, line_no, line, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
    FROM arrest_lines WHERE regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+')
), arrest_fields AS (
    SELECT file_name, line_no, map_from_entries(
        [(n, nullif(fields[list_position(names, n)], '')) FOR n IN list_distinct(names)]) AS f
    FROM (
        SELECT l.*, [lower(n) FOR n IN h.fields] AS names
        FROM arrest_splits l JOIN arrest_splits h ON h.file_name = l.file_name AND h.line_no = 1
    ) WHERE line_no <> 1 AND line <> '' AND len(fields) = len(names)
), filed_arrests AS (
    SELECT file_name, line_no, TRY_CAST(f['arrest_key'] AS BIGINT) AS arrest_key,
        f['arrest_date'] AS arrest_date, TRY_CAST(f['pd_cd'] AS INT) AS pd_cd,
        f['pd_desc'] AS pd_desc, TRY_CAST(f['ky_cd'] AS INT) AS ky_cd, f['ofns_desc'] AS ofns_desc,
        TRY_CAST(f['latitude'] AS DOUBLE) AS latitude,
        TRY_CAST(f['longitude'] AS DOUBLE) AS longitude
    FROM arrest_fields
    WHERE list_bool_and([t IS NULL OR regexp_full_match(t, '-?\d+')
            FOR t IN [f['arrest_key'], f['pd_cd'], f['ky_cd']]])
        AND list_count([arrest_key, pd_cd, ky_cd])
            = list_count([f['arrest_key'], f['pd_cd'], f['ky_cd']])
        AND list_bool_and([t IS NULL
            OR regexp_full_match(t, '-?\d+(\.\d+)?') AND isfinite(TRY_CAST(t AS DOUBLE)) IS TRUE
            FOR t IN [f['latitude'], f['longitude']]])
)
