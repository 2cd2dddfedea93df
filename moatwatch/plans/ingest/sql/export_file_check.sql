WITH counts AS (
    SELECT file_id, count(seq) AS num_records, count(*) FILTER (is_ragged) AS ragged_records
    FROM delivered_files LEFT JOIN delivered_records USING (file_id) GROUP BY ALL
)
SELECT export_id, file_name, file_id, num_records, ragged_records, missing_headers, extra_headers,
    CASE
        WHEN file_id IS NULL THEN 'absent'
        WHEN num_records = 0 THEN 'empty'
        WHEN missing_headers <> [] THEN 'bad_header'
        WHEN ragged_records > 0 THEN 'ragged'
        ELSE 'ok'
    END AS status
FROM (
    SELECT DISTINCT export_id, unnest((SELECT list(file_name) FROM listed_headers)) AS file_name
    FROM waf_files
)
LEFT JOIN delivered_files USING (export_id, file_name)
LEFT JOIN counts USING (file_id)
