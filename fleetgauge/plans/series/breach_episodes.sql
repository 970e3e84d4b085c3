-- uses: cpu_minutes
WITH episodes AS (
    SELECT host, min(minute_start) AS episode_start, max(minute_start) + INTERVAL 1 MINUTE AS episode_end,
           count(*) AS minute_count, max(avg_value) AS peak_avg, if(peak_avg > 90, 'CRITICAL', 'WARNING') AS severity
    FROM (
        SELECT *, minute_start - to_minutes(row_number() OVER (PARTITION BY host ORDER BY minute_start)) AS run
        FROM cpu_minutes WHERE avg_value > 85
    )
    GROUP BY host, run
)
SELECT e.*, m.host IS NOT NULL AS is_recovered
FROM episodes e LEFT JOIN cpu_minutes m ON m.host = e.host AND m.minute_start = e.episode_end
