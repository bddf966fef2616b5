SELECT arrest_date, event_time, event_time::VARCHAR AS event_text, count(*) AS arrests
FROM history GROUP BY ALL
