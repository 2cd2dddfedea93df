WITH measures AS MATERIALIZED (
    SELECT client_ip, count(*) FILTER (severity = 'high') AS num_high,
        count(DISTINCT export_id) AS num_exports
    FROM typed_events WHERE client_ip <> '' GROUP BY client_ip
)
SELECT *, (
    SELECT count(*) FROM measures AS other
    WHERE other.num_high > own.num_high AND other.num_exports > own.num_exports
) AS exceeded_by
FROM measures AS own
