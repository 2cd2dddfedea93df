SELECT export_id, arg_min(ts_local, ts) AS first_local, arg_max(ts_local, ts) AS last_local
FROM timed_events GROUP BY ALL
