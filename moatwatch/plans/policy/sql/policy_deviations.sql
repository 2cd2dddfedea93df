WITH latest AS (
    SELECT webapp_id, protector, rule_name, policy_name, export_id, enabled, rule_mode
    FROM rule_settings JOIN first_meta USING (export_id)
    WHERE webapp_id <> '' AND policy_name <> ''
    QUALIFY export_id = max(export_id) OVER (PARTITION BY webapp_id)
),
usual AS (
    SELECT policy_name, protector, rule_name, enabled AS usual_enabled, rule_mode AS usual_mode,
        sum(count(*)) OVER (PARTITION BY policy_name, protector, rule_name)::BIGINT AS num_apps,
        count(*) AS num_usual
    FROM latest GROUP BY policy_name, protector, rule_name, enabled, rule_mode
    QUALIFY 2 * num_usual > num_apps
)
SELECT * FROM latest JOIN usual USING (policy_name, protector, rule_name)
WHERE enabled <> usual_enabled OR rule_mode IS DISTINCT FROM usual_mode
