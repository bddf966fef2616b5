SELECT * FROM trip_scores
