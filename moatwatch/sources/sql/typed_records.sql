-- Typed views of the raw tables. Instants are UTC timestamps without a zone.
WITH event_time_parts AS (
    SELECT *, regexp_extract(
        event_time,
        '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
        || '(?:Z|([+-])(\d\d)(?::?([0-5]\d))?)?$',
        ['clock', 'sign', 'hours', 'minutes']
    ) AS part,
    coalesce(try_cast(part['hours'] AS INT), 0) * 60
        + coalesce(try_cast(part['minutes'] AS INT), 0) AS offset_minutes
    FROM waf_events
),
typed_events AS (
    SELECT seq, export_id, event_time, event_id AS attack_type, event_severity AS severity,
        client_ip, client_country_name AS country, client_browser AS browser,
        client_useragent AS user_agent,
        CASE WHEN offset_minutes <= 18 * 60 AND part.clock NOT LIKE '0000%' THEN
            try_cast(part.clock AS TIMESTAMP)
            - to_minutes(if(part.sign = '-', -offset_minutes, offset_minutes))
        END AS ts
    FROM event_time_parts
),
timed_events AS (
    SELECT *, timezone('Europe/Moscow', timezone('UTC', ts)) AS ts_local,
        ts_local::DATE AS local_day
    FROM typed_events WHERE ts IS NOT NULL
),
attributed_events AS (SELECT * FROM timed_events WHERE client_ip <> ''),
period_bounds AS (
    SELECT bound, try_cast(bound[:19] AS TIMESTAMP) AS clock,
        clock - to_hours(try_cast(bound[20:22] AS INT))
            - to_minutes(try_cast(bound[20] || bound[24:25] AS INT)) AS ts,
        bound[9:10] || '.' || bound[6:7] || '.' || bound[1:4] AS report_date
    FROM (SELECT start_date AS bound FROM waf_meta UNION SELECT end_date FROM waf_meta)
    WHERE clock IS NOT NULL AND bound NOT LIKE '0000%' AND regexp_full_match(
        bound, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d[+-]((0\d|1[0-7]):[0-5]\d|18:00)'
    )
),
first_meta AS (
    SELECT * FROM waf_meta QUALIFY row_number() OVER (PARTITION BY export_id ORDER BY seq) = 1
),
usable_meta AS (
    SELECT export_id, webapp_id, webapp, opening.ts AS start_ts, closing.ts AS end_ts,
        opening.report_date AS start_date, closing.report_date AS end_date,
        try_cast(m.range_days AS INT) AS range_days,
        greatest(24, 4 * try_cast(m.range_days AS SMALLINT)::INT) AS num_bins
    FROM first_meta AS m
    JOIN period_bounds AS opening ON opening.bound = m.start_date
    JOIN period_bounds AS closing ON closing.bound = m.end_date
    WHERE regexp_full_match(m.range_days, '[0-9]{1,4}')
),
applications AS (SELECT export_id, webapp_id FROM first_meta WHERE webapp_id <> ''),
-- The n-th repeat of an event is the same one in every export of its application.
merged_events AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY export_id, ts, attack_type, severity, client_ip, country, browser, user_agent
        ) AS repeat_no
        FROM attributed_events LEFT JOIN applications USING (export_id)
    )
    QUALIFY 1 = row_number() OVER (
        PARTITION BY webapp_id, if(webapp_id IS NULL, export_id, NULL), repeat_no,
            ts, attack_type, severity, client_ip, country, browser, user_agent
    )
),
typed_protectors AS (
    SELECT seq, export_id, nickname, replace(nickname, '-', '_') AS protector, p.enabled AS flag,
        p.enabled IS NOT DISTINCT FROM 'True' AS enabled, protector_name
    FROM waf_protectors AS p
),
deciding_protectors AS (
    SELECT * FROM typed_protectors WHERE protector IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY export_id, protector ORDER BY seq DESC) = 1
),
typed_rules AS (
    SELECT seq, export_id, r.protector AS nickname, replace(r.protector, '-', '_') AS protector,
        r.enabled AS flag, r.enabled IS NOT DISTINCT FROM 'True' AS enabled, rule_name, rule_mode,
        -- The firewall's action codes and the Russian labels that the report prints for them.
        CASE rule_mode
            WHEN 'block_request' THEN 'Блокировка запроса'
            WHEN 'block_ip' THEN 'Блокировка IP-адреса'
            WHEN 'block_session' THEN 'Блокировка сессии'
            WHEN 'sanitize' THEN 'Санитизация'
            WHEN 'monitoring' THEN 'Мониторинг'
            WHEN 'count' THEN 'Отправка в коррелятор'
            WHEN 'unknown' THEN 'Неизвестный режим'
            WHEN 'n/a' THEN 'Игнорируется (нет действий)'
            ELSE rule_mode
        END AS mode_label
    FROM waf_rules AS r
),
rules_in_force AS (
    SELECT r.* FROM typed_rules AS r JOIN deciding_protectors AS p USING (export_id, protector)
    WHERE r.enabled AND p.enabled
),
rule_settings AS (
    SELECT export_id, protector, rule_name, enabled, rule_mode FROM typed_rules
    WHERE protector IS NOT NULL AND rule_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY export_id, protector, rule_name ORDER BY seq DESC) = 1
),
decided_events AS (
    SELECT e.*, r.protector, r.rule_mode,
        CASE
            WHEN r.rule_mode IN ('block_request', 'block_ip', 'block_session') THEN 'blocked'
            WHEN r.rule_mode = 'sanitize' THEN 'sanitized'
            WHEN r.seq IS NOT NULL THEN 'passed'
            WHEN named.rule_name IS NOT NULL THEN 'inactive'
            ELSE 'no_rule'
        END AS outcome
    FROM typed_events AS e
    LEFT JOIN (
        SELECT * FROM rules_in_force
        QUALIFY row_number() OVER (PARTITION BY export_id, rule_name ORDER BY seq) = 1
    ) AS r ON r.export_id = e.export_id AND r.rule_name = e.attack_type
    LEFT JOIN (SELECT DISTINCT export_id, rule_name FROM typed_rules) AS named
        ON named.export_id = e.export_id AND named.rule_name = e.attack_type
),
severities AS (SELECT unnest(['info', 'low', 'medium', 'high']) AS severity)
