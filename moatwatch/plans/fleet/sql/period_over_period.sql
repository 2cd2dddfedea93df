WITH reports AS (
    SELECT export_id, webapp_id, start_ts, end_ts, count(seq) AS n,
        coalesce(list(DISTINCT client_ip) FILTER (client_ip <> ''), []) AS attackers
    FROM usable_meta LEFT JOIN waf_events USING (export_id) WHERE webapp_id <> '' GROUP BY ALL
),
pairs AS (
    SELECT r.*, p.export_id AS prev_export_id, p.n AS prev_events, p.attackers AS prev_attackers,
        if(p.n IS NULL, NULL, len(list_intersect(r.attackers, p.attackers))) AS in_both
    FROM reports AS r
    LEFT JOIN reports AS p
        ON p.webapp_id = r.webapp_id AND p.end_ts = r.start_ts AND p.export_id <> r.export_id
    QUALIFY row_number() OVER (PARTITION BY r.export_id ORDER BY p.export_id DESC) = 1
)
SELECT export_id, webapp_id, n AS num_of_events, prev_export_id, prev_events,
    (n - prev_events) / nullif(prev_events, 0) AS growth, len(attackers) - in_both AS new_attackers,
    in_both AS returning_attackers, len(prev_attackers) - in_both AS departed_attackers
FROM pairs
