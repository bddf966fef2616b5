SELECT * FROM trip_scores JOIN (
    SELECT location_id, event_time, count(DISTINCT file_month)::INT AS files
    FROM complete_trips GROUP BY ALL
) USING (location_id, event_time)
