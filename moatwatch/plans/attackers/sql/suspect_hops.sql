WITH RECURSIVE rare AS (
    SELECT user_agent, client_ip FROM typed_events WHERE user_agent <> '' AND client_ip <> ''
    GROUP BY user_agent, client_ip QUALIFY count(*) OVER (PARTITION BY user_agent) BETWEEN 2 AND 10
),
links AS (
    SELECT DISTINCT a.client_ip AS src, b.client_ip AS dst
    FROM rare AS a JOIN rare AS b USING (user_agent)
),
reached (client_ip, hops, nearest_source) USING KEY (client_ip) AS (
    SELECT client_ip, 0, client_ip FROM typed_events WHERE client_ip <> '' AND severity = 'high'
    GROUP BY client_ip HAVING count(*) >= 20
    UNION ALL
    SELECT dst, min(hops) + 1, min(nearest_source) FROM reached JOIN links ON src = client_ip
    WHERE dst NOT IN (SELECT client_ip FROM recurring.reached) GROUP BY dst
)
SELECT * FROM reached
