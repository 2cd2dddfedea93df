WITH arrivals AS (
    SELECT export_id, severity, date_trunc('hour', ts)::TIMESTAMP AS hour_start,
        hour_start + INTERVAL 3 HOURS AS closing_time,
        max(ts) OVER (PARTITION BY export_id ORDER BY seq) >= closing_time AS is_late,
        max(ts) OVER (PARTITION BY export_id) >= closing_time AS closed
    FROM timed_events
)
SELECT export_id, hour_start, count(*) FILTER (NOT is_late) AS on_time_events,
    count(*) FILTER (NOT is_late AND severity = 'high') AS on_time_high,
    count(*) FILTER (is_late) AS late_events, closed
FROM arrivals
GROUP BY ALL
