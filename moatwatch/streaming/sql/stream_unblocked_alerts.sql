SELECT seq, export_id, ts, attack_type, client_ip, protector, rule_mode
FROM decided_events WHERE severity = 'high' AND outcome <> 'blocked'
