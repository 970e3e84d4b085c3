-- The last update of every window, rounded as in its summary.
-- uses: window_changelog
SELECT host, window_start, metric, sample_count, avg_value::VARCHAR::DECIMAL(18, 2) AS rounded_avg,
       min_value::VARCHAR::DECIMAL(18, 2) AS rounded_min, max_value::VARCHAR::DECIMAL(18, 2) AS rounded_max, status,
       CASE WHEN avg_value > 90 THEN 'CRITICAL' WHEN avg_value > 85 THEN 'WARNING' END AS severity, update_time
FROM window_changelog
QUALIFY sample_count = max(sample_count) OVER (PARTITION BY host, window_start)
