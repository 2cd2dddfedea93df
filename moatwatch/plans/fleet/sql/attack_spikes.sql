WITH hourly AS (
    SELECT webapp_id, date_trunc('hour', ts) AS hour_start, count(*) AS n
    FROM timed_events JOIN applications USING (export_id) GROUP BY ALL
),
baselines AS (
    SELECT h.*, coalesce(sum(b.n), 0) AS total, coalesce(sum(b.n * b.n), 0) AS squares
    FROM hourly AS h
    LEFT JOIN hourly AS b ON b.webapp_id = h.webapp_id AND b.hour_start < h.hour_start
        AND b.hour_start >= h.hour_start - INTERVAL 24 HOUR
    GROUP BY ALL
)
SELECT webapp_id, hour_start, n AS num_of_events, total / 24 AS baseline_mean,
    sqrt(24 * squares - total * total) / 24 AS baseline_sd
FROM baselines
WHERE n >= 50 AND 24 * n > total
    AND (24 * n - total) * (24 * n - total) > 9 * (24 * squares - total * total)
