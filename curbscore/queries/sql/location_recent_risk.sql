WITH known AS (
    SELECT location_id, count(age) AS arrests, coalesce(sum(pow(0.5, age / 180)), 0) AS risk,
        min(age)::INT AS quiet_days
    FROM location_cells LEFT JOIN (
        SELECT location_id, DATE '2019-01-01' - event_time::DATE AS age FROM matches WHERE age >= 1
    ) USING (location_id) GROUP BY ALL
)
SELECT location_id, arrests, risk, quiet_days FROM locations LEFT JOIN known USING (location_id)
