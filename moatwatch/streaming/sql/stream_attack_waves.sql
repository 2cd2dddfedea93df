WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY export_id, attack_type ORDER BY ts, seq)
        + INTERVAL 15 MINUTE AS after_pause
    FROM timed_events WHERE attack_type IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause)
        OVER (PARTITION BY export_id, attack_type ORDER BY ts, seq) AS wave_no
    FROM marked
)
SELECT export_id, attack_type, min(ts) AS wave_start, max(ts) AS wave_end,
    count(*) AS num_of_events, count(DISTINCT nullif(client_ip, '')) AS num_attackers
FROM numbered GROUP BY export_id, attack_type, wave_no HAVING count(*) >= 10
