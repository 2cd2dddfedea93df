WITH observed AS (SELECT * FROM deciding_protectors JOIN applications USING (export_id)),
states AS (
    SELECT webapp_id, protector, export_id,
        CASE WHEN enabled THEN 'on' WHEN NOT enabled THEN 'off' ELSE 'absent' END AS state
    FROM (SELECT DISTINCT webapp_id, export_id FROM observed)
    JOIN (SELECT DISTINCT webapp_id, protector FROM observed) USING (webapp_id)
    LEFT JOIN observed USING (webapp_id, export_id, protector)
),
starts AS (
    SELECT * FROM states
    QUALIFY state
        <> lag(state, 1, 'absent') OVER (PARTITION BY webapp_id, protector ORDER BY export_id)
)
SELECT webapp_id, protector, export_id AS from_export_id,
    lead(export_id) OVER (PARTITION BY webapp_id, protector ORDER BY export_id) AS to_export_id,
    state
FROM starts
