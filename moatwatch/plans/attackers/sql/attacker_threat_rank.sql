WITH RECURSIVE edges AS (
    SELECT DISTINCT client_ip, webapp_id FROM waf_events JOIN applications USING (export_id)
    WHERE client_ip <> ''
),
links AS (
    SELECT 'address' AS kind, client_ip AS node, 'application' AS to_kind, webapp_id AS to_node
    FROM edges
    UNION ALL
    SELECT 'application', webapp_id, 'address', client_ip FROM edges
),
nodes AS (SELECT kind, node, count(*) AS degree FROM links GROUP BY ALL),
scores AS (
    SELECT 0 AS iteration, kind, node, degree, 1 / (SELECT count(*) FROM nodes) AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, to_kind, to_node, count(*),
        0.15 / (SELECT count(*) FROM nodes) + 0.85 * sum(score / degree)
    FROM scores JOIN links USING (kind, node) WHERE iteration < 10
    GROUP BY iteration, to_kind, to_node
)
SELECT kind, node, degree, score FROM scores WHERE iteration = 10
