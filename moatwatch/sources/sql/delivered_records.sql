-- The four raw tables as the current CSV files of the inbox hold them.
WITH current_files AS (
    SELECT * FROM waf_files
    QUALIFY row_number() OVER (PARTITION BY export_id, file_name ORDER BY file_id DESC) = 1
),
file_lines AS (
    SELECT file_id, seq, [
        if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
        FOR cell IN regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1)
    ] AS cells
    FROM (
        SELECT file_id, unnest(records) AS record, generate_subscripts(records, 1) - 1 AS seq
        FROM (
            SELECT file_id, regexp_extract_all(csv_text, '(?:"[^"]*"|[^"\r\n])+') AS records
            FROM current_files
        )
    )
),
listed_headers (file_name, listed) AS (
    VALUES
        ('events.csv', [
            'TIMESTAMP', 'EVENT_ID', 'EVENT_SEVERITY', 'CLIENT_IP', 'CLIENT_COUNTRY_NAME',
            'CLIENT_BROWSER', 'CLIENT_USERAGENT'
        ]),
        ('meta.csv', ['webapp_id', 'end_date', 'range', 'policy', 'webapp', 'start_date']),
        ('protectors.csv', ['enabled', 'nickname', 'name']),
        ('rules.csv', ['protector', 'enabled', 'name', 'mode'])
),
delivered_files AS (
    SELECT export_id, file_name, file_id, listed, coalesce(cells, []) AS headers,
        list_sort([name FOR name IN listed IF NOT list_contains(headers, name)]) AS missing_headers,
        list_sort(list_distinct([name FOR name IN headers IF NOT list_contains(listed, name)]))
            AS extra_headers
    FROM current_files JOIN listed_headers USING (file_name)
    LEFT JOIN (SELECT * FROM file_lines WHERE seq = 0) USING (file_id)
),
delivered_records AS (
    SELECT export_id, file_name, file_id, seq, len(cells) <> len(headers) AS is_ragged,
        [cells[len(headers) + 1 - list_position(list_reverse(headers), name)] FOR name IN listed]
            AS cell,
        [
            struct_pack(
                header := name,
                cell := cells[len(headers) + 1 - list_position(list_reverse(headers), name)]
            )
            FOR name IN extra_headers
        ] AS extras
    FROM delivered_files JOIN file_lines USING (file_id) WHERE seq > 0
),
waf_events AS (
    SELECT seq, export_id, cell[1] AS event_time, cell[2] AS event_id, cell[3] AS event_severity,
        cell[4] AS client_ip, cell[5] AS client_country_name, cell[6] AS client_browser,
        cell[7] AS client_useragent, extras
    FROM delivered_records WHERE file_name = 'events.csv'
),
waf_meta AS (
    SELECT seq, export_id, cell[1] AS webapp_id, cell[2] AS end_date, cell[3] AS range_days,
        cell[4] AS policy_name, cell[5] AS webapp, cell[6] AS start_date
    FROM delivered_records WHERE file_name = 'meta.csv'
),
waf_protectors AS (
    SELECT seq, export_id, cell[1] AS enabled, cell[2] AS nickname, cell[3] AS protector_name
    FROM delivered_records WHERE file_name = 'protectors.csv'
),
waf_rules AS (
    SELECT seq, export_id, cell[1] AS protector, cell[2] AS enabled, cell[3] AS rule_name,
        cell[4] AS rule_mode, extras
    FROM delivered_records WHERE file_name = 'rules.csv'
)
