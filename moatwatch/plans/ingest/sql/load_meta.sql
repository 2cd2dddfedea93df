SELECT m.export_id, m.webapp_id, m.webapp, m.policy_name, u.export_id IS NOT NULL AS usable,
    u.start_ts, u.end_ts, u.start_date, u.end_date, u.range_days, u.num_bins
FROM first_meta AS m LEFT JOIN usable_meta AS u ON u.export_id = m.export_id
