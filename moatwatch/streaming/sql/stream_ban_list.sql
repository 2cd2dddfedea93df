WITH RECURSIVE offences AS MATERIALIZED (
    SELECT DISTINCT client_ip, ts FROM attributed_events WHERE severity = 'high'
),
bans AS (
    SELECT client_ip, min(ts) AS ban_start, 1 AS level FROM offences GROUP BY client_ip
    UNION ALL
    SELECT client_ip, min(ts), if(min(ts) < ban_start + to_hours(level + 24), level + 1, 1)
    FROM bans JOIN offences USING (client_ip)
    WHERE ts >= ban_start + to_hours(level)
    GROUP BY client_ip, ban_start, level
)
SELECT client_ip, ban_start, ban_start + to_hours(level) AS ban_end, level,
    ban_end > (SELECT max(ts) FROM attributed_events) AS in_force
FROM bans
