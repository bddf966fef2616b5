WITH ends AS (
    SELECT unnest([pulocationid, dolocationid]) AS location_id, unnest([pickup, dropoff]) AS moment,
        unnest([-1, 1]) AS change
    FROM short_trips WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL AND seconds > 0
), balances AS (
    SELECT *, sum(change) OVER (PARTITION BY location_id, moment::DATE ORDER BY hour(moment))
        AS balance
    FROM ends
)
SELECT location_id, moment::DATE AS "day", count(*) FILTER (change < 0) AS departures,
    count(*) FILTER (change > 0) AS arrivals, greatest(-min(balance), 0)::BIGINT AS vehicles_needed,
    CASE WHEN min(balance) < 0 THEN first(hour(moment) ORDER BY balance, moment)::INT END
        AS lowest_hour
FROM balances GROUP BY 1, 2
