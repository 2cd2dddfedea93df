WITH top AS (
    SELECT export_id,
        row_number() OVER (PARTITION BY export_id ORDER BY count(*) DESC, client_ip)::INT AS rank,
        client_ip AS ip, count(*) AS num_of_events
    FROM typed_events WHERE client_ip IS NOT NULL GROUP BY export_id, client_ip QUALIFY rank <= 10
)
SELECT *, num_of_events / sum(num_of_events) OVER (PARTITION BY export_id) AS share FROM top
