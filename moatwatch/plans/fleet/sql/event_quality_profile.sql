WITH marked AS (
    SELECT *, ts < max(ts) OVER (PARTITION BY export_id ORDER BY seq) AS is_late,
        row_number() OVER (
            PARTITION BY export_id, event_time, attack_type, severity, client_ip, country, browser,
                user_agent
        ) > 1 AS is_repeat
    FROM typed_events
)
SELECT export_id, count(*) AS num_of_events, count(*) FILTER (ts IS NULL) AS unreadable_times,
    if(count(start_ts) = 0, NULL, count(*) FILTER (ts < start_ts OR ts >= end_ts))
        AS outside_period,
    count(*) FILTER (is_late) AS out_of_order,
    count(*) FILTER (coalesce(severity, '') NOT IN (FROM severities)) AS unknown_severities,
    count(*) FILTER (coalesce(client_ip, '') = '') AS blank_ips,
    count(*) FILTER (coalesce(country, '') = '') AS blank_countries,
    count(*) FILTER (coalesce(browser, '') = '') AS blank_browsers,
    count(*) FILTER (is_repeat) AS repeats
FROM marked LEFT JOIN usable_meta USING (export_id) GROUP BY export_id
