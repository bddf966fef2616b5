WITH ranked AS (
    SELECT distance_limit, amount_limit, location_id,
        sum((trip_distance <> 0 AND trip_distance < distance_limit)::INT
            + (passenger_count > 1)::INT + (total_amount > amount_limit)::INT)::BIGINT AS score,
        rank() OVER (PARTITION BY distance_limit, amount_limit ORDER BY score DESC) AS rank
    FROM (
        SELECT *, unnest([5, 10, 20]) AS amount_limit
        FROM (SELECT *, unnest([1, 2, 3]) AS distance_limit FROM complete_trips)
    ) GROUP BY 1, 2, 3
)
SELECT r.*, r.rank - s.rank AS rank_shift
FROM ranked r JOIN ranked s
    ON s.location_id = r.location_id AND s.distance_limit = 2 AND s.amount_limit = 5
