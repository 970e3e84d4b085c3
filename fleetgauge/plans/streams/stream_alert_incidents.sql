-- uses: decoded_alerts
WITH gaps AS (
    SELECT *, alert_time - lag(alert_time) OVER (PARTITION BY host ORDER BY alert_time) AS gap FROM decoded_alerts
)
SELECT host, min(alert_time) AS first_time, max(alert_time) AS last_time, count(*) AS alert_count,
       max(avg_value) AS peak_avg, min(alert_time) FILTER (is_critical) AS critical_since
FROM (SELECT *, count(*) FILTER (gap >= INTERVAL 5 MINUTES) OVER (PARTITION BY host ORDER BY alert_time) AS run FROM gaps)
GROUP BY host, run
