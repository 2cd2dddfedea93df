SELECT export_id, protector, enabled, CASE WHEN enabled THEN coalesce(listed, []) END AS rules
FROM deciding_protectors
LEFT JOIN (
    SELECT export_id, protector, list(struct_pack(rule_name, mode_label) ORDER BY seq) AS listed
    FROM rules_in_force GROUP BY ALL
) USING (export_id, protector)
