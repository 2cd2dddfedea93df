SELECT regexp_replace(event_time, '[0-9]', '9', 'g') AS spelling, count(*) AS num_of_events,
    count(ts) AS num_readable, min(ts) AS first_ts, max(ts) AS last_ts
FROM typed_events GROUP BY ALL
