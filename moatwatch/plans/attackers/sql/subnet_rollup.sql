WITH halves AS (
    SELECT *, split(client_ip, '::') AS half,
        if(half[1] = '', [], split(half[1], ':')) AS head,
        if(coalesce(half[2], '') = '', [], split(half[2], ':')) AS tail
    FROM typed_events WHERE client_ip LIKE '%:%'
),
addresses AS (
    SELECT export_id, severity, 4 AS ip_version, split(client_ip, '.') AS address,
        array_to_string(address[:3], '.') || '.0/24' AS network
    FROM typed_events
    WHERE regexp_full_match(client_ip || '.', '((0|[1-9]\d?|1\d\d|2[0-4]\d|25[0-5])\.){4}')
    UNION ALL
    SELECT export_id, severity, 6,
        [
            lpad(lower(part), 4, '0')
            FOR part IN head || repeat(['0'], greatest(8 - len(head || tail), 0)) || tail
        ] AS address,
        array_to_string(address[:4], ':') || '::/64'
    FROM halves
    WHERE if(len(half) = 1, len(head) = 8, len(half) = 2 AND len(head || tail) < 8)
        AND [part FOR part IN head || tail IF NOT regexp_full_match(part, '[0-9a-fA-F]{1,4}')] = []
)
SELECT network, ip_version, count(*) AS num_of_events,
    count(*) FILTER (severity = 'high') AS num_high, count(DISTINCT address) AS num_addresses,
    count(DISTINCT export_id) AS num_exports
FROM addresses GROUP BY ALL
