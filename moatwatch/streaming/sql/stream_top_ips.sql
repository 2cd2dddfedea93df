WITH top AS (
    SELECT local_day,
        row_number() OVER (PARTITION BY local_day ORDER BY count(*) DESC, client_ip)::INT AS rank,
        client_ip AS ip, count(*) AS num_of_events
    FROM timed_events WHERE client_ip IS NOT NULL GROUP BY local_day, client_ip QUALIFY rank <= 10
)
SELECT *, num_of_events / sum(num_of_events) OVER (PARTITION BY local_day) AS share FROM top
