WITH pairs AS (
    SELECT *, lag(export_id) OVER (PARTITION BY webapp_id ORDER BY export_id) AS prev_export_id
    FROM applications SEMI JOIN rule_settings USING (export_id) QUALIFY prev_export_id IS NOT NULL
),
earlier AS (
    SELECT p.*, protector, rule_name, enabled AS old_enabled, rule_mode AS old_mode
    FROM pairs AS p JOIN rule_settings AS s ON s.export_id = p.prev_export_id
),
later AS (
    SELECT p.*, protector, rule_name, enabled AS new_enabled, rule_mode AS new_mode
    FROM pairs AS p JOIN rule_settings USING (export_id)
)
SELECT export_id, protector, rule_name, webapp_id, prev_export_id,
    CASE WHEN old_enabled IS NULL THEN 'added' WHEN new_enabled IS NULL THEN 'removed'
        ELSE 'changed'
    END AS change,
    old_enabled, new_enabled, old_mode, new_mode
FROM earlier FULL JOIN later USING (export_id, protector, rule_name, webapp_id, prev_export_id)
WHERE old_enabled IS DISTINCT FROM new_enabled OR old_mode IS DISTINCT FROM new_mode
