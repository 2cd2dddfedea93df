SELECT export_id, seq AS record_no, ts, attack_type, severity, typed_events.client_ip, country,
    browser, user_agent, extras
FROM typed_events JOIN waf_events USING (export_id, seq) JOIN delivered_files USING (export_id)
WHERE file_name = 'events.csv' AND missing_headers = []
