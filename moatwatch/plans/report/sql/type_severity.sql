WITH pairs AS (
    SELECT export_id, attack_type, severity AS seen, min(seq) AS first_seq
    FROM typed_events WHERE attack_type IS NOT NULL GROUP BY ALL
)
SELECT export_id, attack_type, upper(arg_max(seen, first_seq)) AS severity FROM pairs GROUP BY ALL
