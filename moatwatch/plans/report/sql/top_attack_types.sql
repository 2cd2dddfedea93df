WITH pairs AS (
    SELECT export_id, attack_type, severity AS seen, count(*) AS n, min(seq) AS first_seq
    FROM typed_events WHERE attack_type IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT export_id,
        row_number() OVER (PARTITION BY export_id ORDER BY sum(n) DESC, attack_type)::INT AS rank,
        attack_type, sum(n)::BIGINT AS num_of_events, upper(arg_max(seen, first_seq)) AS severity
    FROM pairs GROUP BY export_id, attack_type
)
SELECT *, false AS is_other FROM ranked WHERE rank <= 10
UNION ALL
SELECT export_id, 11, 'Others', sum(num_of_events)::BIGINT, 'INFO', true
FROM ranked WHERE rank > 10 GROUP BY export_id
