SELECT seq, export_id, severity, event_time, attack_type, client_ip
FROM typed_events JOIN severities USING (severity)
