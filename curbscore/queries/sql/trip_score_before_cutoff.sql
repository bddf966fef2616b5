SELECT * FROM trip_scores WHERE event_time < TIMESTAMP '2018-01-01'
