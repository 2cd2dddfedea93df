WITH rates AS (
    SELECT client_ip, unnest([5, 10, 20, 50, 100, 200]) AS rate_limit,
        count(*) OVER (
            PARTITION BY client_ip ORDER BY epoch_us(ts)
            RANGE BETWEEN 59999999 PRECEDING AND 1 PRECEDING
        ) + row_number() OVER (PARTITION BY client_ip, ts) AS rate
    FROM merged_events
)
SELECT rate_limit, count(*) FILTER (rate > rate_limit) AS stopped_events,
    count(DISTINCT client_ip) FILTER (rate > rate_limit) AS stopped_attackers,
    stopped_events / count(*) AS share
FROM rates GROUP BY rate_limit
