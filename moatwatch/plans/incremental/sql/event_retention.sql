WITH aged AS (
    SELECT *, coalesce(local_day > max(local_day) OVER () - 14, false) AS is_retained
    FROM typed_events LEFT JOIN (SELECT seq, local_day FROM timed_events) USING (seq)
)
SELECT 'event' AS tier, export_id, local_day, attack_type, severity, seq, client_ip, user_agent,
    1::BIGINT AS num_of_events
FROM aged WHERE is_retained
UNION ALL
SELECT 'count', export_id, local_day, attack_type, severity, NULL, NULL, NULL, count(*)
FROM aged WHERE NOT is_retained
GROUP BY export_id, local_day, attack_type, severity
