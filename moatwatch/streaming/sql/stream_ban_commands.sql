WITH RECURSIVE minutes AS MATERIALIZED (
    SELECT DISTINCT client_ip, date_trunc('minute', ts)::TIMESTAMP AS minute
    FROM attributed_events WHERE severity = 'high'
),
offences AS (FROM minutes WHERE epoch(minute) >= 0),
bans AS (
    SELECT client_ip, min(minute) AS ban_start, 1 AS level FROM offences GROUP BY client_ip
    UNION ALL
    SELECT client_ip, min(minute), if(min(minute) < ban_start + to_hours(level + 24), level + 1, 1)
    FROM bans JOIN offences USING (client_ip)
    WHERE minute >= ban_start + to_hours(level)
    GROUP BY client_ip, ban_start, level
)
SELECT client_ip, 'ban' AS command, ban_start AS effective_at, level FROM bans
UNION ALL
SELECT client_ip, 'late', minute, 0 FROM minutes WHERE epoch(minute) < 0
UNION ALL
SELECT client_ip, 'lift', ban_start + to_hours(level) AS ban_end, level FROM bans
WHERE ban_end <= (SELECT max(minute) FROM offences) - INTERVAL 5 MINUTES
