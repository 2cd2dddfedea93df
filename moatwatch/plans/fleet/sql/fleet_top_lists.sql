WITH top AS (
    SELECT dimension,
        row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, value)::INT AS rank,
        value, count(*) AS num_of_events, count(DISTINCT export_id) AS num_exports
    FROM (
        SELECT export_id, unnest(['attack_type', 'ip', 'country', 'browser']) AS dimension,
            unnest([attack_type, client_ip, nullif(country, ''), nullif(browser, '')]) AS value
        FROM typed_events
    )
    WHERE value IS NOT NULL GROUP BY dimension, value QUALIFY rank <= 10
)
SELECT *, num_of_events / sum(num_of_events) OVER (PARTITION BY dimension) AS share,
    num_of_events / (SELECT count(*) FROM waf_events) AS share_of_all
FROM top
