WITH RECURSIVE rare AS (
    SELECT user_agent, client_ip FROM typed_events WHERE user_agent <> '' AND client_ip <> ''
    GROUP BY user_agent, client_ip QUALIFY count(*) OVER (PARTITION BY user_agent) BETWEEN 2 AND 10
),
links AS (
    SELECT DISTINCT a.client_ip AS src, b.client_ip AS dst
    FROM rare AS a JOIN rare AS b USING (user_agent)
),
reached AS (
    SELECT src AS origin, src AS client_ip FROM links GROUP BY src HAVING src = min(dst)
    UNION
    SELECT origin, dst FROM reached JOIN links ON src = client_ip WHERE dst > origin
),
members AS (SELECT client_ip, min(origin) AS campaign FROM reached GROUP BY ALL)
SELECT client_ip, campaign, count(*) OVER (PARTITION BY campaign) AS campaign_size,
    sum(count(*)) OVER (PARTITION BY campaign)::BIGINT AS campaign_events
FROM members JOIN waf_events USING (client_ip) GROUP BY client_ip, campaign
