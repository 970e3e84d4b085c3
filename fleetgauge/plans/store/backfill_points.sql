-- uses: stored_points, good_records
SELECT *, false AS is_backfilled
FROM stored_points
WHERE NOT (measurement = 'server_metrics' AND point_time >= '2026-03-09 23:45:00' AND point_time < '2026-03-10 00:15:00')
UNION ALL
SELECT 'server_metrics', host, if(sum(metric_value) / count(*) > 85, 'BREACH', 'NORMAL'),
       date_trunc('millisecond', max(record_time)), (sum(metric_value) / count(*))::VARCHAR::DECIMAL(18, 2)::DOUBLE,
       min(metric_value)::VARCHAR::DECIMAL(18, 2)::DOUBLE, max(metric_value)::VARCHAR::DECIMAL(18, 2)::DOUBLE,
       count(*), true
FROM good_records WHERE record_time >= '2026-03-09 23:45:00' AND record_time < '2026-03-10 00:15:00'
GROUP BY host, window_start
