WITH periods AS (
    SELECT webapp_id, start_ts, end_ts, max(export_id) AS export_id, count(*) AS num_exports
    FROM usable_meta WHERE webapp_id <> '' GROUP BY ALL
)
SELECT periods.*,
    count(*) FILTER (severity = 'high') AS num_of_high_attacks,
    count(*) FILTER (severity = 'medium') AS num_of_medium_attacks,
    count(*) FILTER (severity = 'low') AS num_of_low_attacks,
    count(*) FILTER (severity = 'info') AS num_of_info_attacks
FROM periods LEFT JOIN typed_events USING (export_id) GROUP BY ALL
