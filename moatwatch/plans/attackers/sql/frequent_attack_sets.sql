WITH RECURSIVE contents AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY export_id, client_ip) AS basket, attack_type
    FROM typed_events WHERE client_ip <> '' AND attack_type <> ''
),
total AS (SELECT max(basket) FROM contents),
occurrences AS (
    SELECT DISTINCT basket, []::VARCHAR[] AS attack_types FROM contents
    UNION ALL
    SELECT basket, list_append(attack_types, attack_type) AS grown
    FROM occurrences JOIN contents USING (basket)
    WHERE len(attack_types) < 4 AND attack_type > coalesce(attack_types[-1], '')
    QUALIFY count(*) OVER (PARTITION BY grown) * 100 >= greatest(500, (FROM total))
)
SELECT attack_types, len(attack_types)::INT AS set_size, count(*) AS num_baskets,
    count(*) / (FROM total) AS support
FROM occurrences WHERE len(attack_types) >= 2 GROUP BY attack_types
