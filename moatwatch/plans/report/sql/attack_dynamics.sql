WITH spans AS (
    SELECT export_id, num_bins AS n, if(min(ts) = max(ts), 500000, 0) AS margin,
        epoch_us(min(ts))::HUGEINT - margin AS lo, epoch_us(max(ts))::HUGEINT + margin AS hi
    FROM timed_events JOIN usable_meta USING (export_id) GROUP BY export_id, num_bins
),
cells AS (
    SELECT export_id, n, bin, unnest(['info', 'low', 'medium', 'high']) AS severity,
        make_timestamp((lo + (bin * (hi - lo) + n - 1) // n)::BIGINT) AS bin_start,
        make_timestamp((lo + ((bin + 1) * (hi - lo) + n - 1) // n)::BIGINT) AS bin_end
    FROM (SELECT *, unnest(range(n)) AS bin FROM spans)
)
SELECT c.export_id, bin::INT AS bin, c.severity, bin_start, bin_end,
    count(*) FILTER (ts >= bin_start AND (ts < bin_end OR bin = n - 1)) AS num_of_events
FROM cells AS c LEFT JOIN timed_events AS e ON e.export_id = c.export_id AND e.severity = c.severity
GROUP BY ALL
