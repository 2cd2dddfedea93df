-- For files in which no cell is a JSON object or array.
WITH cells AS (
    SELECT export_id, seq, unnest(extras, recursive := true)
    FROM waf_events JOIN delivered_files USING (export_id)
    WHERE file_name = 'events.csv' AND missing_headers = []
),
kinds AS (
    SELECT *, regexp_extract(cell, '\?(.*)', 1) AS query,
        CASE
            WHEN coalesce(cell, '') = '' THEN 'null'
            WHEN regexp_full_match(cell, '-?(0|[1-9]\d{0,17})') THEN 'integer'
            WHEN regexp_full_match(cell, '-?(0|[1-9]\d{0,17})\.\d{1,18}') THEN 'decimal'
            WHEN cell IN ('True', 'true', 'False', 'false') THEN 'boolean'
            WHEN regexp_full_match(cell, '/\S*') THEN 'object'
            ELSE 'string'
        END AS kind
    FROM cells
),
targets AS (FROM kinds WHERE kind = 'object'),
pairs AS (
    SELECT *, unnest(split(query, '&')) AS pair, generate_subscripts(split(query, '&'), 1) AS place
    FROM targets
),
fields AS (
    SELECT export_id, [header] AS field, kind,
        CASE
            WHEN kind = 'boolean' THEN lower(cell)
            WHEN kind = 'decimal' THEN rtrim(cell, '0')
            WHEN kind IN ('integer', 'string') THEN cell
        END AS value
    FROM kinds
    UNION ALL SELECT export_id, [header, 'path'], 'string', split_part(cell, '?', 1) FROM targets
    UNION ALL SELECT export_id, [header, 'query'], 'string', query FROM targets
    UNION ALL SELECT export_id, [header, 'parameters'], 'object', NULL FROM targets
    UNION ALL
    SELECT export_id, [header, 'parameters', split_part(pair, '=', 1)] AS field, 'string',
        regexp_extract(pair, '=(.*)', 1)
    FROM pairs WHERE contains(pair, '=')
    QUALIFY place = max(place) OVER (PARTITION BY export_id, seq, field)
)
SELECT field, kind, count(*) AS num_of_events, count(DISTINCT value) AS num_values,
    min(export_id) AS first_export_id, max(export_id) AS last_export_id
FROM fields
GROUP BY ALL
