SELECT 'protectors' AS source, nickname, protector, count(*) AS num_rows
FROM typed_protectors GROUP BY ALL
UNION ALL
SELECT 'rules', nickname, protector, count(*) FROM typed_rules GROUP BY ALL
