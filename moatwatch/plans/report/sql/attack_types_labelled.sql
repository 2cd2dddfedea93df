WITH pairs AS (
    SELECT export_id, attack_type, severity AS seen, count(*) AS n, min(seq) AS first_seq
    FROM typed_events WHERE attack_type IS NOT NULL GROUP BY ALL
)
SELECT export_id, attack_type, sum(n)::BIGINT AS num_of_events,
    coalesce(list(seen ORDER BY first_seq) FILTER (seen IS NOT NULL), []) AS severities,
    upper(severities[-1]) AS severity
FROM pairs GROUP BY export_id, attack_type
