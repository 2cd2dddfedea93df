WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY export_id, client_ip ORDER BY ts, seq)
        + INTERVAL 30 MINUTE AS after_pause
    FROM attributed_events
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause)
        OVER (PARTITION BY export_id, client_ip ORDER BY ts, seq) AS session_no
    FROM marked
)
SELECT export_id, client_ip, min(ts) AS session_start, max(ts) AS session_end,
    count(*) AS num_of_events, count(*) FILTER (severity = 'high') AS num_high,
    count(DISTINCT attack_type) AS num_attack_types,
    first(attack_type ORDER BY ts, seq) AS first_attack_type
FROM numbered GROUP BY export_id, client_ip, session_no
