WITH top AS (
    SELECT export_id,
        row_number() OVER (PARTITION BY export_id ORDER BY count(*) DESC, browser)::INT AS rank,
        browser AS ua, count(*) AS num_of_events
    FROM typed_events WHERE browser <> '' GROUP BY export_id, browser QUALIFY rank <= 10
)
SELECT *, num_of_events / sum(num_of_events) OVER (PARTITION BY export_id) AS share FROM top
