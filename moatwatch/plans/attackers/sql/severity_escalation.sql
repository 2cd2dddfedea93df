WITH probed AS (
    SELECT *, min(ts) FILTER (severity IN ('info', 'low'))
        OVER (PARTITION BY export_id, client_ip) AS probe_at
    FROM attributed_events QUALIFY ts >= probe_at
),
counted AS (
    SELECT *, rank() OVER (PARTITION BY export_id, client_ip ORDER BY ts) - 1 AS events_before
    FROM probed
)
SELECT export_id, client_ip, probe_at, ts AS strike_at, attack_type AS strike_type,
    (epoch_us(ts) - epoch_us(probe_at)) / 1e6 AS lead_seconds, events_before
FROM counted WHERE severity = 'high' AND ts > probe_at
QUALIFY row_number() OVER (PARTITION BY export_id, client_ip ORDER BY ts, seq) = 1
