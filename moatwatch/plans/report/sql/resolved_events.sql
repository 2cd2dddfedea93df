SELECT seq, export_id, client_ip, country, browser
FROM typed_events WHERE country <> '' AND browser <> ''
