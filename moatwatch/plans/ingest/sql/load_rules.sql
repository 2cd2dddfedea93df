SELECT seq, export_id, protector, enabled, rule_name, rule_mode, mode_label FROM typed_rules
