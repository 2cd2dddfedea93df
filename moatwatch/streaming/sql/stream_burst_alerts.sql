SELECT export_id, client_ip, window_start, count(*) AS num_of_events,
    count(*) FILTER (severity = 'high') AS num_high
FROM (
    SELECT *, date_trunc('minute', ts) - to_minutes(unnest(range(5))) AS window_start
    FROM attributed_events
)
GROUP BY ALL HAVING count(*) >= 30
