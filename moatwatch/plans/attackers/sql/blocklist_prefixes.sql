WITH RECURSIVE addresses AS (
    SELECT list_reduce(split(client_ip, '.')::BIGINT[], lambda high, low: high * 256 + low)
        AS address, count(*) AS n
    FROM waf_events
    WHERE regexp_full_match(client_ip || '.', '((0|[1-9]\d?|1\d\d|2[0-4]\d|25[0-5])\.){4}')
    GROUP BY ALL
),
total AS (SELECT sum(n) AS n FROM addresses),
-- The addresses that no longer listed prefix holds, at each length.
unclaimed AS (
    SELECT 32 AS prefix_length, address, n FROM addresses
    UNION ALL
    SELECT prefix_length - 1, address, n FROM unclaimed WHERE prefix_length > 8
    QUALIFY 1000 * sum(n) OVER (PARTITION BY address >> (32 - prefix_length)) < (FROM total)
),
listed AS (
    SELECT prefix_length, address >> (32 - prefix_length) << (32 - prefix_length) AS lowest,
        sum(n)::BIGINT AS own_events
    FROM unclaimed GROUP BY ALL HAVING 1000 * sum(n) >= (FROM total)
)
SELECT concat_ws('.', lowest >> 24, lowest >> 16 & 255, lowest >> 8 & 255, lowest & 255) AS network,
    prefix_length, own_events, sum(n)::BIGINT AS total_events
FROM listed
JOIN addresses ON address >= lowest AND address < lowest + (1::BIGINT << (32 - prefix_length))
GROUP BY ALL
