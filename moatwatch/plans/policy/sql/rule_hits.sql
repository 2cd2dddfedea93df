SELECT r.seq, r.export_id, protector, rule_name, count(e.seq) AS num_of_events,
    count(DISTINCT nullif(client_ip, '')) AS num_attackers, max(ts) AS last_hit
FROM rules_in_force AS r
LEFT JOIN typed_events AS e ON e.export_id = r.export_id AND attack_type = rule_name
GROUP BY ALL
