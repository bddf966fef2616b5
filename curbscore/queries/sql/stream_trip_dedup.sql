SELECT pulocationid AS location_id, tpep_pickup_datetime::DATE AS day, count(*) AS trips
FROM (SELECT DISTINCT * EXCLUDE (file_month) FROM taxi_trips) GROUP BY ALL
