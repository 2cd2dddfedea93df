WITH counts AS (
    SELECT webapp_id, local_day, attack_type, export_id, count(*) AS num_of_events,
        count(*) FILTER (severity = 'high') AS num_high,
        sum(count(*)) OVER (PARTITION BY export_id, local_day) AS day_events
    FROM timed_events JOIN applications USING (export_id) WHERE attack_type IS NOT NULL
    GROUP BY webapp_id, local_day, attack_type, export_id
)
SELECT * EXCLUDE (day_events) FROM counts
QUALIFY rank() OVER (PARTITION BY webapp_id, local_day ORDER BY day_events DESC, export_id DESC) = 1
