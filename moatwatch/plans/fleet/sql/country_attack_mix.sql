SELECT country, attack_type, count(*) AS num_of_events,
    count(*) / sum(count(*)) OVER (PARTITION BY country) AS share_in_country,
    share_in_country / (sum(count(*)) OVER (PARTITION BY attack_type) / sum(count(*)) OVER ())
        AS lift
FROM typed_events WHERE country <> '' AND attack_type <> '' GROUP BY country, attack_type
