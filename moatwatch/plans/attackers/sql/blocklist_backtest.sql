WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT list_reduce(split(client_ip, '.')::BIGINT[], lambda high, low: high * 256 + low)
        AS address,
        local_day > (SELECT max(local_day) FROM timed_events) - 7 AS is_tested,
        severity = 'high' AS is_high
    FROM timed_events
    WHERE regexp_full_match(client_ip || '.', '((0|[1-9]\d?|1\d\d|2[0-4]\d|25[0-5])\.){4}')
),
addresses AS MATERIALIZED (
    SELECT address, count(*) FILTER (is_high AND NOT is_tested) AS past,
        count(*) FILTER (is_tested) AS tested, count(*) FILTER (is_high AND is_tested) AS tested_high
    FROM numbered GROUP BY address
),
total AS (SELECT sum(past) FROM addresses),
-- The addresses that no longer listed prefix holds, at each length.
unclaimed AS (
    SELECT 32 AS prefix_length, * FROM addresses
    UNION ALL
    SELECT * REPLACE (prefix_length - 1 AS prefix_length) FROM unclaimed AS u
    WHERE u.prefix_length > 8
    QUALIFY 1000 * sum(past) OVER (PARTITION BY address >> (32 - u.prefix_length))
        < greatest((FROM total), 1)
),
placed AS (
    SELECT *, address >> (32 - prefix_length) << (32 - prefix_length) AS lowest FROM unclaimed
)
SELECT concat_ws('.', lowest >> 24, lowest >> 16 & 255, lowest >> 8 & 255, lowest & 255) AS network,
    prefix_length, sum(past)::BIGINT AS past_high, sum(tested)::BIGINT AS stopped_events,
    sum(tested_high)::BIGINT AS stopped_high, count(*) FILTER (tested > 0) AS stopped_addresses,
    count(*) FILTER (tested > 0 AND past + tested_high = 0) AS bystanders
FROM placed
GROUP BY ALL
HAVING 1000 * sum(past) >= greatest((FROM total), 1)
