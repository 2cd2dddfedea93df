SELECT seq, export_id, protector,
    row_number() OVER (PARTITION BY export_id, protector ORDER BY seq)::INT AS position,
    rule_name, rule_mode
FROM rules_in_force
