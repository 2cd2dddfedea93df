SELECT export_id,
    row_number() OVER (PARTITION BY export_id ORDER BY count(*) DESC, country)::INT AS rank,
    country AS cn, count(*) AS num_of_events
FROM typed_events WHERE country <> '' GROUP BY export_id, country QUALIFY rank <= 10
