WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY client_ip ORDER BY ts, seq)
        + INTERVAL 30 MINUTE AS after_pause
    FROM merged_events WHERE webapp_id IS NOT NULL
),
numbered AS (
    SELECT *,
        count(*) FILTER (after_pause) OVER (PARTITION BY client_ip ORDER BY ts, seq) AS sweep_no
    FROM marked
)
SELECT client_ip, min(ts) AS sweep_start, max(ts) AS sweep_end,
    count(DISTINCT webapp_id) AS num_applications, count(*) AS num_of_events,
    count(*) FILTER (severity = 'high') AS num_high
FROM numbered GROUP BY client_ip, sweep_no HAVING num_applications >= 3
