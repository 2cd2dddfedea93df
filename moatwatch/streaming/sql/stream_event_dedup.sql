SELECT DISTINCT export_id, ts, attack_type, severity, client_ip, country, browser, user_agent
FROM timed_events
