-- uses: points_upsert
WITH fields AS (
    SELECT host, status, point_time, TIMESTAMP '2026-03-10 00:40:00' AS now, epoch(now - point_time) AS age,
           unnest(['avg', 'min', 'max', 'count']) AS field_name,
           unnest([avg_value, min_value, max_value, sample_count::DOUBLE]) AS field_value
    FROM points_upsert WHERE measurement = 'server_metrics'
), shown AS (
    SELECT * FROM fields WHERE isfinite(field_value) AND age > 0 AND age <= 900
), means AS (
    SELECT host, status, field_name, time_bucket(INTERVAL 15 SECONDS, point_time) AS period, avg(field_value) AS mean
    FROM shown WHERE field_name <> 'count'
    GROUP BY ALL
), grid AS (
    SELECT *, unnest(range(TIMESTAMP '2026-03-10 00:25:00', TIMESTAMP '2026-03-10 00:40:00', INTERVAL 15 SECONDS)) AS period
    FROM (SELECT DISTINCT host, status, field_name FROM means)
)
SELECT if(field_name = 'avg', 'downsample_avg', 'downsample_min_max') AS panel, host, status, field_name,
       period + INTERVAL 15 SECONDS AS row_time, mean AS panel_value
FROM grid LEFT JOIN means USING (host, status, field_name, period)
UNION ALL
SELECT 'current_status', host, status, field_name, max(point_time), arg_max(field_value, point_time)
FROM shown WHERE age <= 60 AND field_name = 'avg' GROUP BY host, status, field_name
UNION ALL
SELECT 'breach_count', host, status, field_name, now, count(*)
FROM shown WHERE age <= 300 AND status = 'BREACH' GROUP BY host, status, field_name, now
UNION ALL
SELECT 'total_processed', host, status, field_name, now, sum(field_value)
FROM shown WHERE age <= 300 AND field_name = 'count' GROUP BY host, status, field_name, now
UNION ALL
SELECT 'recent_points', host, status, field_name, point_time, field_value
FROM shown WHERE age <= 300
QUALIFY dense_rank() OVER (PARTITION BY host, status ORDER BY point_time DESC) <= 20
