SELECT * FROM (
    SELECT row_id, location_id,
        CASE WHEN location_id IS NULL THEN 'null_id'
            WHEN row_id > min(row_id) OVER same_id THEN 'repeated_id'
            WHEN location_id IN (SELECT location_id FROM locations) THEN 'already_stored'
        END AS reason,
        CASE WHEN location_id IS NOT NULL THEN min(row_id) OVER same_id END AS first_row_id
    FROM taxi_zones WINDOW same_id AS (PARTITION BY location_id)
) WHERE reason IS NOT NULL
