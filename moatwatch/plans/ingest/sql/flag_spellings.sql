SELECT 'protectors' AS source, flag, enabled, count(*) AS num_rows
FROM typed_protectors GROUP BY ALL
UNION ALL
SELECT 'rules', flag, enabled, count(*) FROM typed_rules GROUP BY ALL
