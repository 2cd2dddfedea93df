SELECT export_id, outcome, count(*) AS num_of_events,
    count(*) FILTER (severity = 'high') AS num_high,
    count(*) / sum(count(*)) OVER (PARTITION BY export_id) AS share
FROM decided_events GROUP BY export_id, outcome
