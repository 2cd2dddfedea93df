WITH targeted AS (
    SELECT client_ip, webapp_id FROM waf_events JOIN applications USING (export_id)
    WHERE client_ip <> '' GROUP BY client_ip, webapp_id
    QUALIFY count(*) OVER (PARTITION BY client_ip) <= 20
),
sized AS (SELECT *, count(*) OVER (PARTITION BY webapp_id) AS size FROM targeted)
SELECT a.webapp_id AS webapp_id_a, b.webapp_id AS webapp_id_b, count(*) AS num_shared,
    count(*) / (max(a.size + b.size) - count(*)) AS jaccard
FROM sized AS a JOIN sized AS b ON a.client_ip = b.client_ip AND a.webapp_id < b.webapp_id
GROUP BY ALL HAVING count(*) >= 3
