SELECT file_name, line_no,
    TRY_CAST(f['vendorid'] AS INT) AS vendorid,
    TRY_CAST(f['tpep_pickup_datetime'] AS TIMESTAMP) AS tpep_pickup_datetime,
    TRY_CAST(f['tpep_dropoff_datetime'] AS TIMESTAMP) AS tpep_dropoff_datetime,
    TRY_CAST(f['passenger_count'] AS INT) AS passenger_count,
    TRY_CAST(f['trip_distance'] AS DOUBLE) AS trip_distance,
    TRY_CAST(f['ratecodeid'] AS INT) AS ratecodeid,
    f['store_and_fwd_flag'] AS store_and_fwd_flag,
    TRY_CAST(f['pulocationid'] AS BIGINT) AS pulocationid,
    TRY_CAST(f['dolocationid'] AS BIGINT) AS dolocationid,
    TRY_CAST(f['payment_type'] AS INT) AS payment_type,
    TRY_CAST(f['fare_amount'] AS DOUBLE) AS fare_amount,
    TRY_CAST(f['extra'] AS DOUBLE) AS extra,
    TRY_CAST(f['mta_tax'] AS DOUBLE) AS mta_tax,
    TRY_CAST(f['tip_amount'] AS DOUBLE) AS tip_amount,
    TRY_CAST(f['tolls_amount'] AS DOUBLE) AS tolls_amount,
    TRY_CAST(f['improvement_surcharge'] AS DOUBLE) AS improvement_surcharge,
    TRY_CAST(f['total_amount'] AS DOUBLE) AS total_amount,
    TRY_CAST(f['congestion_surcharge'] AS DOUBLE) AS congestion_surcharge
FROM trip_fields
WHERE list_bool_and([e.value IS NULL OR CASE
    WHEN e.key IN ('vendorid', 'passenger_count', 'ratecodeid', 'payment_type')
        THEN regexp_full_match(e.value, '-?\d+') AND TRY_CAST(e.value AS INT) IS NOT NULL
    WHEN e.key IN ('pulocationid', 'dolocationid')
        THEN regexp_full_match(e.value, '-?\d+') AND TRY_CAST(e.value AS BIGINT) IS NOT NULL
    WHEN e.key IN ('tpep_pickup_datetime', 'tpep_dropoff_datetime')
        THEN length(e.value) = 19 AND (TRY_CAST(e.value AS TIMESTAMP)::VARCHAR = e.value) IS TRUE
    WHEN e.key IN ('trip_distance', 'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount',
            'improvement_surcharge', 'total_amount', 'congestion_surcharge')
        THEN regexp_full_match(e.value, '-?\d+(\.\d+)?')
            AND isfinite(TRY_CAST(e.value AS DOUBLE)) IS TRUE
    ELSE true END FOR e IN map_entries(f)])
