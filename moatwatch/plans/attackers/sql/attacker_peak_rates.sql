WITH rates AS (
    SELECT client_ip, ts, count(*) OVER (
        PARTITION BY client_ip ORDER BY epoch_us(ts) RANGE 59999999 PRECEDING
    ) AS rate
    FROM attributed_events
)
SELECT client_ip, count(*) AS num_of_events, max(rate) AS peak_events,
    first(ts ORDER BY rate DESC, ts) AS peak_at
FROM rates GROUP BY ALL
