WITH pairs AS (
    SELECT earlier.export_id AS old_export_id, later.export_id AS new_export_id, webapp_id,
        greatest(earlier.start_ts, later.start_ts) AS from_ts,
        least(earlier.end_ts, later.end_ts) AS to_ts
    FROM usable_meta AS earlier JOIN usable_meta AS later USING (webapp_id)
    WHERE webapp_id <> '' AND old_export_id < new_export_id AND from_ts < to_ts
),
compared AS (
    SELECT pairs.*, ts, attack_type, severity, client_ip, country, browser, user_agent,
        count(*) FILTER (export_id = old_export_id) AS m,
        count(*) FILTER (export_id = new_export_id) AS n
    FROM (SELECT *, unnest([old_export_id, new_export_id]) AS side FROM pairs) AS sides
    JOIN pairs USING (old_export_id, new_export_id)
    LEFT JOIN timed_events ON export_id = side AND ts >= sides.from_ts AND ts < sides.to_ts
    GROUP BY ALL
)
SELECT old_export_id, new_export_id, webapp_id, from_ts, to_ts,
    sum(least(m, n))::BIGINT AS matched_events, sum(greatest(m - n, 0))::BIGINT AS only_old,
    sum(greatest(n - m, 0))::BIGINT AS only_new,
    sum(least(m, n)) / nullif(sum(greatest(m, n)), 0) AS agreement
FROM compared
GROUP BY ALL
