WITH counts AS (
    SELECT export_id,
        count(*) FILTER (severity = 'high') AS num_of_high_attacks,
        count(*) FILTER (severity = 'medium') AS num_of_medium_attacks,
        count(*) FILTER (severity = 'low') AS num_of_low_attacks,
        count(*) FILTER (severity = 'info') AS num_of_info_attacks
    FROM usable_meta LEFT JOIN typed_events USING (export_id) GROUP BY ALL
),
spans AS (
    SELECT export_id, num_bins AS n, if(min(ts) = max(ts), 500000, 0) AS margin,
        epoch_us(min(ts))::HUGEINT - margin AS lo, epoch_us(max(ts))::HUGEINT + margin AS hi
    FROM timed_events JOIN usable_meta USING (export_id) GROUP BY export_id, num_bins
),
bins AS (
    SELECT export_id, bin::INT AS bin,
        make_timestamp((lo + (bin * (hi - lo) + n - 1) // n)::BIGINT) AS bin_start,
        make_timestamp(if(bin = n - 1, hi + 1, lo + ((bin + 1) * (hi - lo) + n - 1) // n)::BIGINT)
            AS beyond
    FROM (SELECT *, unnest(range(n)) AS bin FROM spans)
),
timelines AS (
    SELECT export_id,
        list(struct_pack(bin, bin_start, info, low, medium, high) ORDER BY bin) AS timeline
    FROM (
        SELECT b.export_id, bin, bin_start,
            count(*) FILTER (severity = 'info') AS info,
            count(*) FILTER (severity = 'low') AS low,
            count(*) FILTER (severity = 'medium') AS medium,
            count(*) FILTER (severity = 'high') AS high
        FROM bins AS b
        LEFT JOIN timed_events AS e ON e.export_id = b.export_id AND ts >= bin_start AND ts < beyond
        GROUP BY ALL
    )
    GROUP BY ALL
),
ranked_types AS (
    SELECT export_id,
        row_number() OVER (PARTITION BY export_id ORDER BY sum(n) DESC, attack_type) AS rank,
        attack_type, sum(n)::BIGINT AS num_of_events, upper(arg_max(seen, first_seq)) AS severity
    FROM (
        SELECT export_id, attack_type, severity AS seen, count(*) AS n, min(seq) AS first_seq
        FROM typed_events WHERE attack_type IS NOT NULL GROUP BY ALL
    )
    GROUP BY export_id, attack_type
),
type_lists AS (
    SELECT export_id,
        list(struct_pack(attack_type, num_of_events, severity) ORDER BY rank) AS type_list
    FROM (
        SELECT * FROM ranked_types WHERE rank <= 10
        UNION ALL
        SELECT export_id, 11, 'Others', sum(num_of_events)::BIGINT, 'INFO'
        FROM ranked_types WHERE rank > 10 GROUP BY export_id
    )
    GROUP BY ALL
),
top_values AS (
    SELECT export_id, dimension, value, count(*) AS num_of_events,
        row_number() OVER (PARTITION BY export_id, dimension ORDER BY count(*) DESC, value) AS rank
    FROM (
        SELECT export_id, unnest(['ip', 'cn', 'ua']) AS dimension,
            unnest([client_ip, nullif(country, ''), nullif(browser, '')]) AS value
        FROM typed_events
    )
    WHERE value IS NOT NULL GROUP BY export_id, dimension, value QUALIFY rank <= 10
),
top_lists AS (
    SELECT export_id,
        list(struct_pack(ip := value, num_of_events, share) ORDER BY rank)
            FILTER (dimension = 'ip') AS ips,
        list(struct_pack(cn := value, num_of_events, share) ORDER BY rank)
            FILTER (dimension = 'cn') AS countries,
        list(struct_pack(ua := value, num_of_events, share) ORDER BY rank)
            FILTER (dimension = 'ua') AS browsers
    FROM (
        SELECT *,
            num_of_events / sum(num_of_events) OVER (PARTITION BY export_id, dimension) AS share
        FROM top_values
    )
    GROUP BY ALL
),
protector_lists AS (
    SELECT export_id, list(
        struct_pack(protector, enabled, rules := CASE WHEN enabled THEN coalesce(listed, []) END)
        ORDER BY protector
    ) AS protector_list
    FROM deciding_protectors
    LEFT JOIN (
        SELECT export_id, protector, list(struct_pack(rule_name, mode_label) ORDER BY seq) AS listed
        FROM rules_in_force GROUP BY ALL
    ) USING (export_id, protector)
    GROUP BY ALL
)
SELECT export_id, webapp, start_date, end_date, counts.* EXCLUDE (export_id),
    coalesce(timeline, []) AS attack_dynamics, coalesce(type_list, []) AS attacks_by_type,
    coalesce(ips, []) AS top_ips, coalesce(countries, []) AS top_countries,
    coalesce(browsers, []) AS top_browsers, coalesce(protector_list, []) AS protectors
FROM usable_meta
JOIN counts USING (export_id)
LEFT JOIN timelines USING (export_id)
LEFT JOIN type_lists USING (export_id)
LEFT JOIN top_lists USING (export_id)
LEFT JOIN protector_lists USING (export_id)
