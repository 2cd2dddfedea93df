SELECT client_ip, row_number() OVER by_volume AS rank, count(*) AS num_of_events,
    sum(count(*)) OVER by_volume / sum(count(*)) OVER () AS cumulative_share
FROM waf_events WHERE client_ip <> '' GROUP BY client_ip
WINDOW by_volume AS (ORDER BY count(*) DESC, client_ip)
