-- uses: decoded_alerts, summary_statuses
WITH raised AS (
    SELECT host, date_trunc('minute', alert_time) AS minute_start, count(*) AS n FROM decoded_alerts GROUP BY ALL
), summarised AS (
    SELECT host, date_trunc('minute', summary_time) AS minute_start, count(*) AS n
    FROM summary_statuses WHERE status = 'BREACH'
    GROUP BY ALL
)
SELECT host, minute_start, coalesce(s.n, 0) AS summary_count, coalesce(a.n, 0) AS alert_count,
       CASE WHEN a.n IS NULL THEN 'no_alert' WHEN s.n IS NULL THEN 'no_summary'
            WHEN a.n = s.n THEN 'matched' ELSE 'count_differs' END AS outcome
FROM raised a FULL JOIN summarised s USING (host, minute_start)
