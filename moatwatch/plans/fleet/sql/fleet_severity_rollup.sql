WITH owned AS (
    SELECT coalesce(policy_name, '') AS policy_name, coalesce(webapp_id, '') AS webapp_id, severity,
        client_ip
    FROM typed_events LEFT JOIN first_meta USING (export_id)
)
SELECT CASE grouping(policy_name, webapp_id)
        WHEN 0 THEN 'application' WHEN 1 THEN 'policy' ELSE 'total'
    END AS level,
    policy_name, webapp_id, count(*) AS num_of_events,
    count(*) FILTER (severity = 'high') AS num_of_high_attacks,
    count(*) FILTER (severity = 'medium') AS num_of_medium_attacks,
    count(*) FILTER (severity = 'low') AS num_of_low_attacks,
    count(*) FILTER (severity = 'info') AS num_of_info_attacks,
    count(DISTINCT nullif(client_ip, '')) AS num_attackers
FROM owned GROUP BY ROLLUP (policy_name, webapp_id)
