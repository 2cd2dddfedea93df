SELECT client_ip, min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS num_of_events,
    count(*) FILTER (severity = 'high') AS num_high, count(DISTINCT export_id) AS num_exports,
    count(DISTINCT attack_type) AS num_attack_types,
    last(country ORDER BY ts, seq) FILTER (country <> '') AS country
FROM attributed_events GROUP BY client_ip
