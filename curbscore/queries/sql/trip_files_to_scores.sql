WITH typed AS (
    SELECT TRY_CAST(f['pulocationid'] AS BIGINT) AS location_id,
        TRY_CAST(f['tpep_pickup_datetime'] AS TIMESTAMP) AS pickup,
        TRY_CAST(f['passenger_count'] AS BIGINT) AS passengers,
        TRY_CAST(f['trip_distance'] AS DOUBLE) AS distance,
        TRY_CAST(f['total_amount'] AS DOUBLE) AS amount
    FROM trip_fields
    WHERE length(f['tpep_pickup_datetime']) = 19 AND pickup::VARCHAR = f['tpep_pickup_datetime']
        AND list_bool_and([regexp_full_match(t, '-?\d+') AND TRY_CAST(t AS BIGINT) IS NOT NULL
            FOR t IN [f['vendorid'], f['passenger_count'], f['pulocationid']]])
        AND list_bool_and([regexp_full_match(t, '-?\d+(\.\d+)?')
            AND TRY_CAST(split_part(t, '.', 1) AS BIGINT) IS NOT NULL
            FOR t IN [f['trip_distance'], f['total_amount']]])
), scored AS (
    SELECT *, round(distance * 100)::HUGEINT AS distance_100,
        passengers::HUGEINT * 100 AS passengers_100, round(amount * 100)::HUGEINT AS amount_100,
        (distance <> 0 AND distance < 2)::INT + (passengers > 1)::INT + (amount > 5)::INT AS points
    FROM typed
)
SELECT location_id, date_trunc('hour', pickup + INTERVAL 30 MINUTE) AS event_time,
    TRY_CAST(sum(distance_100) // (100 * count(*)) AS INT) AS distance_avg,
    TRY_CAST(sum(passengers_100) // (100 * count(*)) AS INT) AS psg_count_avg,
    TRY_CAST(sum(amount_100) // (100 * count(*)) AS INT) AS amount_avg,
    count(*) AS "count", sum(points)::BIGINT AS score
FROM scored GROUP BY ALL
