WITH complete AS (SELECT export_id, file_name FROM delivered_files WHERE missing_headers = [])
SELECT export_id, r.seq AS record_no, protector, r.enabled, rule_name, rule_mode, protector_name,
    p.enabled AS protector_enabled
FROM (FROM typed_rules JOIN complete USING (export_id) WHERE file_name = 'rules.csv') AS r
LEFT JOIN (
    FROM deciding_protectors JOIN complete USING (export_id) WHERE file_name = 'protectors.csv'
) AS p USING (export_id, protector)
