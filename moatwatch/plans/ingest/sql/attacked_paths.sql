WITH placed AS (
    SELECT event_severity, client_ip, map_from_entries(extras) AS cell,
        nullif(cell['NODE'], '') AS node,
        nullif(regexp_extract(cell['REQUEST_PATH'], '^(/[^\s?]*)\S*$', 1), '') AS request_path
    FROM waf_events JOIN delivered_files USING (export_id)
    WHERE file_name = 'events.csv' AND missing_headers = []
)
SELECT node, request_path, count(*) AS num_of_events,
    count(*) FILTER (event_severity = 'high') AS num_high,
    count(DISTINCT nullif(client_ip, '')) AS num_attackers
FROM placed
WHERE node IS NOT NULL OR request_path IS NOT NULL
GROUP BY ALL
