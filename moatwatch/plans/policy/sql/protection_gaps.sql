WITH latest AS (
    SELECT *, if(policy_name <> '', count(*) OVER (PARTITION BY policy_name) - 1, 0) AS num_peers
    FROM (
        SELECT export_id, webapp_id, policy_name FROM first_meta
        WHERE webapp_id <> ''
        QUALIFY export_id = max(export_id) OVER (PARTITION BY webapp_id)
    )
),
blocking AS (
    SELECT policy_name, rule_name AS attack_type, count(*) AS n
    FROM (
        SELECT * FROM rules_in_force JOIN latest USING (export_id)
        QUALIFY row_number() OVER (PARTITION BY export_id, rule_name ORDER BY seq) = 1
    )
    WHERE rule_mode IN ('block_request', 'block_ip', 'block_session') AND policy_name <> ''
    GROUP BY ALL
)
SELECT webapp_id, attack_type, policy_name, export_id, outcome, count(*) AS num_high, num_peers,
    coalesce(n, 0) AS blocking_peers
FROM decided_events JOIN latest USING (export_id)
LEFT JOIN blocking USING (policy_name, attack_type)
WHERE severity = 'high' AND attack_type <> '' AND outcome <> 'blocked' GROUP BY ALL
