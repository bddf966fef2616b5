SELECT location_id, event_time, list_sort(list(trip_distance)) AS distances,
    list_sort(list(passenger_count)) AS passengers, list_sort(list(total_amount)) AS amounts,
    sum(points)::BIGINT AS score
FROM complete_trips GROUP BY ALL
