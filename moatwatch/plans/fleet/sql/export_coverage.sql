WITH periods AS (SELECT * FROM usable_meta WHERE webapp_id <> '' AND start_ts < end_ts),
changes AS (
    SELECT webapp_id, from_ts,
        count(*) FILTER (start_ts <= from_ts AND from_ts < end_ts) AS num_exports
    FROM (SELECT DISTINCT webapp_id, unnest([start_ts, end_ts]) AS from_ts FROM periods)
    JOIN periods USING (webapp_id)
    GROUP BY webapp_id, from_ts
    QUALIFY num_exports <> lag(num_exports, 1, 0) OVER (PARTITION BY webapp_id ORDER BY from_ts)
)
SELECT webapp_id, from_ts, lead(from_ts) OVER (PARTITION BY webapp_id ORDER BY from_ts) AS to_ts,
    num_exports,
    CASE num_exports WHEN 0 THEN 'gap' WHEN 1 THEN 'covered' ELSE 'overlap' END AS state
FROM changes QUALIFY to_ts IS NOT NULL
