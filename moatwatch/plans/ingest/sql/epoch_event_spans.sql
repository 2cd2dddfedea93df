SELECT export_id, min(epoch_us(ts)) AS first_micros, max(epoch_us(ts)) AS last_micros,
    (last_micros - first_micros) / 1e6 AS span_seconds
FROM timed_events GROUP BY export_id
