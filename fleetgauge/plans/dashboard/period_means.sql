-- The mean of every series in each 80-second period of the last 15 minutes.
-- uses: panel_series
WITH means AS (
    SELECT host, status, field_name, time_bucket(INTERVAL 80 SECONDS, point_time) AS period, avg(field_value) AS mean_value
    FROM panel_series WHERE age > 0 AND age <= 900
    GROUP BY ALL
), grid AS (
    SELECT DISTINCT host, status, field_name,
           unnest(range(TIMESTAMP '2026-03-10 00:14:40', TIMESTAMP '2026-03-10 00:30:00', INTERVAL 80 SECONDS)) AS period
    FROM means
)
SELECT host, status, field_name, least(period + INTERVAL 80 SECONDS, TIMESTAMP '2026-03-10 00:30:00') AS period_end,
       mean_value
FROM grid LEFT JOIN means USING (host, status, field_name, period)
