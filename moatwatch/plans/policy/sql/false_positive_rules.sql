WITH blocked AS (
    SELECT DISTINCT coalesce(policy_name, '') AS policy_name, attack_type AS rule_name, client_ip
    FROM decided_events LEFT JOIN first_meta USING (export_id)
    WHERE outcome = 'blocked' AND client_ip <> ''
),
judged AS (
    SELECT *, client_ip IN (SELECT client_ip FROM typed_events WHERE browser <> '') AND NOT EXISTS (
        SELECT * FROM typed_events AS e
        WHERE e.client_ip = b.client_ip AND severity = 'high'
            AND attack_type IS DISTINCT FROM b.rule_name
    ) AS is_harmless
    FROM blocked AS b
),
counted AS (
    SELECT policy_name, rule_name, count(*) AS blocked_addresses,
        count(*) FILTER (is_harmless) AS harmless_addresses
    FROM judged GROUP BY ALL
)
SELECT policy_name, rule_name,
    (row_number() OVER (
        PARTITION BY policy_name ORDER BY harmless_addresses DESC, blocked_addresses, rule_name
    ))::INT AS rank,
    blocked_addresses, harmless_addresses, harmless_addresses / blocked_addresses AS harmless_share
FROM counted
