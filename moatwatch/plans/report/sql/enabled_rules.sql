SELECT seq, export_id, protector, rule_name, rule_mode FROM typed_rules WHERE enabled
