SELECT export_id, attack_type, count(*) AS num_of_events
FROM typed_events WHERE attack_type IS NOT NULL GROUP BY ALL
