SELECT bound, ts, count(*) AS num_rows
FROM (SELECT unnest([start_date, end_date]) AS bound FROM waf_meta)
LEFT JOIN period_bounds USING (bound)
GROUP BY ALL
