-- Of the runs of three breaching minutes that the same minute resolves, only the first fires.
-- uses: cpu_minutes
SELECT host, min(minute_start) + INTERVAL 1 MINUTE AS fired_at, next_calm + INTERVAL 1 MINUTE AS resolved_at
FROM (
    SELECT *,
           count(*) FILTER (avg_value > 85) OVER (timeline RANGE INTERVAL 2 MINUTES PRECEDING) AS run,
           min(minute_start) FILTER (avg_value <= 75) OVER (timeline ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
               AS next_calm
    FROM cpu_minutes
    WINDOW timeline AS (PARTITION BY host ORDER BY minute_start)
)
WHERE run = 3
GROUP BY host, next_calm
