WITH seconds AS (
    SELECT DISTINCT client_ip, date_trunc('second', ts)::TIMESTAMP AS second,
        severity = 'high' AS is_strike
    FROM attributed_events WHERE severity IN ('info', 'low', 'high')
)
SELECT client_ip, strike.second AS strike_at, min(probe.second) AS first_probe_at,
    max(probe.second) AS last_probe_at, count(*) AS probing_seconds
FROM seconds AS strike JOIN seconds AS probe USING (client_ip)
WHERE strike.is_strike AND NOT probe.is_strike
    AND strike.second > probe.second AND strike.second <= probe.second + INTERVAL 5 MINUTES
GROUP BY ALL
