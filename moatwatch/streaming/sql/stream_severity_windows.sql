SELECT webapp_id, time_bucket(INTERVAL 6 HOUR, ts, INTERVAL 3 HOUR) AS window_start, severity,
    count(*) AS num_of_events
FROM timed_events JOIN applications USING (export_id) JOIN severities USING (severity)
GROUP BY ALL
