SELECT webapp_id, protector, rule_name, enabled, rule_mode,
    min(export_id) OVER same_rule AS first_export_id, export_id AS last_export_id,
    export_id < max(export_id) OVER (PARTITION BY webapp_id) AS is_deleted
FROM rule_settings JOIN applications USING (export_id)
WINDOW same_rule AS (PARTITION BY webapp_id, protector, rule_name)
QUALIFY export_id = max(export_id) OVER same_rule
