WITH ordered AS MATERIALIZED (
    SELECT client_ip, ts, seq, severity, row_number() OVER (ORDER BY ts, seq) AS place
    FROM attributed_events
)
SELECT strike.client_ip, probe.ts AS probe_at, trial.ts AS trial_at, strike.ts AS strike_at,
    probe.seq AS probe_seq, trial.seq AS trial_seq, strike.seq AS strike_seq
FROM (FROM ordered WHERE severity = 'high') AS strike
ASOF JOIN (FROM ordered WHERE severity = 'medium') AS trial
    ON trial.client_ip = strike.client_ip AND trial.place < strike.place
ASOF JOIN (FROM ordered WHERE severity IN ('info', 'low')) AS probe
    ON probe.client_ip = trial.client_ip AND probe.place < trial.place
WHERE strike.ts <= probe.ts + INTERVAL 30 MINUTES
QUALIFY row_number() OVER (PARTITION BY probe.place ORDER BY strike.place) = 1
