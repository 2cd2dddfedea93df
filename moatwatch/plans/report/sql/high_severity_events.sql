SELECT seq, export_id, ts, attack_type, severity, client_ip, country, browser, user_agent
FROM typed_events WHERE severity = 'high'
