WITH trials AS (
    SELECT client_ip, severity, ts, unnest([1, 10, 60, 1440, 10080]) AS ban_minutes,
        max(ts) FILTER (severity = 'high') OVER (
            PARTITION BY client_ip ORDER BY epoch_us(ts)
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS banned_at
    FROM merged_events
)
SELECT ban_minutes, count(*) FILTER (is_stopped) AS stopped_events,
    count(*) FILTER (is_stopped AND severity = 'high') AS stopped_high,
    count(DISTINCT client_ip) FILTER (is_stopped) AS stopped_attackers,
    stopped_events / count(*) AS share
FROM (SELECT *, ts <= banned_at + to_minutes(ban_minutes) AS is_stopped FROM trials)
GROUP BY ban_minutes
