SELECT seq, export_id, ts, ts_local, local_day, attack_type, severity, client_ip, country, browser,
    user_agent
FROM timed_events
