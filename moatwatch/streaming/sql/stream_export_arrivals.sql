WITH files AS (
    SELECT export_id, file_name, count(DISTINCT file_id) AS uploads, min(received_at) AS earliest,
        max(received_at) AS latest
    FROM (SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at) FROM waf_files)
    WHERE file_name IN ('events.csv', 'meta.csv', 'protectors.csv', 'rules.csv') GROUP BY ALL
)
SELECT export_id, sum(uploads)::BIGINT AS num_uploads,
    [
        name FOR name IN ['events.csv', 'meta.csv', 'protectors.csv', 'rules.csv']
        IF NOT list_contains(list(file_name), name)
    ] AS missing_files,
    min(earliest) AS first_at, max(latest) AS last_at,
    CASE WHEN count(*) = 4 THEN max(earliest) END AS ready_at,
    coalesce(last_at > ready_at, false) AS needs_rebuild
FROM files GROUP BY export_id
