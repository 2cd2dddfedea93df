WITH findings AS (
    SELECT 'rules' AS source, r.seq, unnest([
        if(p.seq IS NULL, 'orphan_rule', NULL),
        if(r.enabled AND NOT p.enabled, 'shadowed_rule', NULL),
        if(mode_label IS NOT DISTINCT FROM rule_mode, 'unknown_mode', NULL),
        if(r.flag IN ('True', 'False'), NULL, 'odd_flag')
    ]) AS finding, r.export_id, r.protector
    FROM typed_rules AS r LEFT JOIN deciding_protectors AS p USING (export_id, protector)
    UNION ALL
    SELECT 'protectors', p.seq, unnest([
        if(last.seq > p.seq, 'overridden_protector', NULL),
        if(p.enabled AND coalesce(last.seq, p.seq) = p.seq AND n IS NULL, 'empty_protector', NULL),
        if(p.flag IN ('True', 'False'), NULL, 'odd_flag')
    ]), p.export_id, p.protector
    FROM typed_protectors AS p
    LEFT JOIN deciding_protectors AS last USING (export_id, protector)
    LEFT JOIN (
        SELECT export_id, protector, count(*) AS n FROM typed_rules WHERE enabled GROUP BY ALL
    ) USING (export_id, protector)
)
SELECT * FROM findings WHERE finding IS NOT NULL
