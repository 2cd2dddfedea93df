WITH steps AS (
    SELECT client_ip, lag(attack_type) OVER in_order AS from_type, attack_type AS to_type
    FROM attributed_events WHERE attack_type <> ''
    WINDOW in_order AS (PARTITION BY export_id, client_ip ORDER BY ts, seq)
    QUALIFY ts <= lag(ts) OVER in_order + INTERVAL 30 MINUTE
)
SELECT from_type, to_type, count(*) AS num_transitions, count(DISTINCT client_ip) AS num_attackers,
    count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS probability
FROM steps GROUP BY from_type, to_type
