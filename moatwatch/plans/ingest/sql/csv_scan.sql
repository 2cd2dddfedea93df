SELECT waf_events.*, missing_headers
FROM waf_events JOIN delivered_files USING (export_id) WHERE file_name = 'events.csv'
