WITH good AS (
    SELECT export_id FROM delivered_files
    WHERE missing_headers = [] OR file_id NOT IN (SELECT file_id FROM delivered_records)
    GROUP BY export_id HAVING count(*) = 4
    EXCEPT
    SELECT export_id FROM typed_events WHERE ts IS NULL
),
counted AS (
    SELECT *, count(attack_type) OVER (PARTITION BY export_id, attack_type) AS type_events,
        count(client_ip) OVER (PARTITION BY export_id, client_ip) AS ip_events
    FROM typed_events
),
summaries AS (
    SELECT export_id, webapp, start_date, end_date,
        count(*) FILTER (severity = 'high') AS num_of_high_attacks,
        count(*) FILTER (severity = 'medium') AS num_of_medium_attacks,
        count(*) FILTER (severity = 'low') AS num_of_low_attacks,
        count(*) FILTER (severity = 'info') AS num_of_info_attacks,
        first(attack_type ORDER BY type_events DESC, attack_type) AS top_attack_type,
        first(client_ip ORDER BY ip_events DESC, client_ip) AS top_ip,
        coalesce(num_rules, 0) AS active_rules,
        count(DISTINCT (attack_type, user_agent))
            FILTER (attack_type IS NOT NULL AND user_agent IS NOT NULL) AS agent_rows
    FROM usable_meta JOIN good USING (export_id)
    LEFT JOIN counted USING (export_id)
    LEFT JOIN (
        SELECT export_id, count(*) AS num_rules FROM rules_in_force GROUP BY ALL
    ) USING (export_id)
    GROUP BY ALL
)
SELECT export_id, if(start_date IS NULL, 'failed', 'ok') AS status, summaries.* EXCLUDE (export_id)
FROM (SELECT DISTINCT export_id FROM waf_files) LEFT JOIN summaries USING (export_id)
