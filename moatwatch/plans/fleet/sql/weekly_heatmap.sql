WITH cells AS (
    SELECT severity, (cell // 24 + 1)::INT AS weekday, (cell % 24)::INT AS hour
    FROM (SELECT severity, unnest(range(168)) AS cell FROM severities)
)
SELECT severity, weekday, hour, count(seq) AS num_of_events,
    count(seq) / nullif(sum(count(seq)) OVER (PARTITION BY severity), 0) AS share
FROM cells
LEFT JOIN (
    SELECT seq, severity, isodow(ts_local) AS weekday, hour(ts_local) AS hour FROM timed_events
) USING (severity, weekday, hour)
GROUP BY severity, weekday, hour
