WITH days AS (
    SELECT DISTINCT client_ip, local_day, min(local_day) OVER (PARTITION BY client_ip) AS first_day
    FROM attributed_events
)
SELECT local_day, count(*) AS active_attackers,
    count(*) FILTER (local_day = first_day) AS new_attackers,
    count(*) FILTER (local_day > first_day) AS returning_attackers,
    (
        SELECT count(DISTINCT client_ip) FROM days AS week
        WHERE week.local_day BETWEEN today.local_day - 6 AND today.local_day
    ) AS active_7d
FROM days AS today GROUP BY local_day
