WITH complete AS (
    SELECT export_id, list(file_name) AS names FROM delivered_files WHERE missing_headers = []
    GROUP BY export_id
),
configured AS (
    SELECT export_id FROM complete WHERE list_has_all(names, ['rules.csv', 'protectors.csv'])
    INTERSECT SELECT export_id FROM waf_rules INTERSECT SELECT export_id FROM waf_protectors
),
deciding AS (
    SELECT r.*, raw.extras, r.rule_mode IN ('block_request', 'block_ip', 'block_session') AS blocks
    FROM rules_in_force AS r JOIN waf_rules AS raw USING (export_id, seq)
    WHERE r.export_id IN (FROM configured)
    QUALIFY row_number() OVER (PARTITION BY r.export_id, r.rule_name ORDER BY r.seq) = 1
),
attacks AS (
    SELECT export_id, attack_type, (SELECT max(export_id) FROM configured) AS candidate_export_id,
        count(*) AS num_of_events, count(*) FILTER (severity = 'high') AS num_high
    FROM typed_events JOIN complete USING (export_id)
    WHERE attack_type IS NOT NULL AND list_contains(names, 'events.csv')
    GROUP BY export_id, attack_type
)
SELECT a.*, own.blocks IS TRUE AS blocked_now, shared.blocks IS TRUE AS blocked_after,
    shared.protector, shared.rule_mode, shared.extras AS rule_extras
FROM attacks AS a
LEFT JOIN deciding AS own ON own.export_id = a.export_id AND own.rule_name = a.attack_type
LEFT JOIN deciding AS shared
    ON shared.export_id = a.candidate_export_id AND shared.rule_name = a.attack_type
WHERE candidate_export_id IS NOT NULL
