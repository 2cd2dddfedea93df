SELECT export_id,
    count(*) FILTER (severity = 'high') AS num_of_high_attacks,
    count(*) FILTER (severity = 'medium') AS num_of_medium_attacks,
    count(*) FILTER (severity = 'low') AS num_of_low_attacks,
    count(*) FILTER (severity = 'info') AS num_of_info_attacks
FROM typed_events FULL JOIN first_meta USING (export_id)
GROUP BY ALL
