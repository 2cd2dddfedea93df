SELECT export_id, attack_type, severity, count(*) AS num_of_events, min(seq) AS first_seq
FROM typed_events WHERE attack_type IS NOT NULL GROUP BY ALL
