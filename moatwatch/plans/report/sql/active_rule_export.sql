SELECT export_id, seq, protector, coalesce(rule_name, '') AS rule_name,
    coalesce(mode_label, '') AS mode_label
FROM rules_in_force
