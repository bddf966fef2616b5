SELECT file_month,
    CASE WHEN vendorid IS NULL THEN 'vendorid'
        WHEN tpep_pickup_datetime IS NULL THEN 'tpep_pickup_datetime'
        WHEN passenger_count IS NULL THEN 'passenger_count'
        WHEN isfinite(trip_distance) IS NOT TRUE THEN 'trip_distance'
        WHEN pulocationid IS NULL THEN 'pulocationid'
        WHEN isfinite(total_amount) IS NOT TRUE THEN 'total_amount'
        WHEN tpep_pickup_datetime < file_month THEN 'before_month'
        WHEN tpep_pickup_datetime >= file_month + INTERVAL 1 MONTH THEN 'after_month'
        ELSE 'ok' END AS outcome,
    count(*) AS trips, count(*) / sum(count(*)) OVER (PARTITION BY file_month) AS share
FROM taxi_trips GROUP BY 1, 2
