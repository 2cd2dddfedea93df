WITH weights (severity, weight) AS (VALUES ('info', 1), ('low', 2), ('medium', 5), ('high', 10)),
-- A weight is scaled to the start of its UTC day by a factor that is rounded to 20 bits.
scaled AS (
    SELECT client_ip, ts, epoch_us(date_trunc('day', ts)) AS day_start,
        weight * round(pow(2, 20 + (epoch_us(ts) - day_start) / 86400e6)) / pow(2, 20) AS weight,
        epoch_us(max(ts) OVER (PARTITION BY client_ip)) AS own_last,
        epoch_us(max(ts) OVER ()) AS overall_last
    FROM attributed_events JOIN weights USING (severity)
)
SELECT client_ip, max(ts) AS last_seen,
    sum(weight * pow(0.5, (own_last - day_start) / 86400e6)) AS score_when_seen,
    sum(weight * pow(0.5, (overall_last - day_start) / 86400e6)) AS threat_score
FROM scaled
GROUP BY client_ip
