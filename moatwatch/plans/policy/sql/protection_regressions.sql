WITH pairs AS (
    SELECT *, lag(export_id) OVER (PARTITION BY webapp_id ORDER BY export_id) AS prev_export_id
    FROM applications
    WHERE export_id IN (SELECT export_id FROM waf_rules WHERE rule_name IS NOT NULL)
),
outcomes AS (
    SELECT r.export_id, r.rule_name AS attack_type,
        CASE
            WHEN active.seq IS NULL THEN 'inactive'
            WHEN r.rule_mode IN ('block_request', 'block_ip', 'block_session') THEN 'blocked'
            WHEN r.rule_mode = 'sanitize' THEN 'sanitized'
            ELSE 'passed'
        END AS outcome
    FROM typed_rules AS r LEFT JOIN rules_in_force AS active ON active.seq = r.seq
    WHERE r.rule_name IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY r.export_id, r.rule_name ORDER BY active.seq NULLS LAST) = 1
)
SELECT p.export_id, earlier.attack_type, webapp_id, prev_export_id,
    coalesce(later.outcome, 'no_rule') AS outcome, count(e.seq) AS num_of_events,
    count(*) FILTER (severity = 'high') AS num_high
FROM pairs AS p
JOIN outcomes AS earlier ON earlier.export_id = prev_export_id
LEFT JOIN outcomes AS later
    ON later.export_id = p.export_id AND later.attack_type = earlier.attack_type
LEFT JOIN typed_events AS e ON e.export_id = p.export_id AND e.attack_type = earlier.attack_type
WHERE earlier.outcome = 'blocked' AND later.outcome IS DISTINCT FROM 'blocked'
GROUP BY ALL
