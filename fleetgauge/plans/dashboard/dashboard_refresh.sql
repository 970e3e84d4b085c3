-- uses: period_means, current_status, breach_count, total_processed, recent_points, panel_series
SELECT if(field_name = 'avg', 'downsample_avg', 'downsample_min_max') AS panel, host, status, field_name,
       period_end AS row_time, mean_value AS panel_value
FROM period_means WHERE field_name <> 'count'
UNION ALL
SELECT 'current_status', host, status, 'avg', point_time, avg_value FROM current_status
UNION ALL
SELECT 'breach_count', host, 'BREACH', field_name, TIMESTAMP '2026-03-10 00:30:00', breach_points FROM breach_count
UNION ALL
SELECT 'total_processed', host, status, 'count', TIMESTAMP '2026-03-10 00:30:00', total_count FROM total_processed
UNION ALL
SELECT 'recent_points', host, status, field_name, point_time, field_value
FROM recent_points JOIN panel_series USING (host, status, point_time)
