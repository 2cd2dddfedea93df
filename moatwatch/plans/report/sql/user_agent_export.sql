SELECT export_id, attack_type, user_agent, count(*) AS num_of_events
FROM typed_events WHERE attack_type IS NOT NULL AND user_agent IS NOT NULL GROUP BY ALL
