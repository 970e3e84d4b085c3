-- uses: panel_series
SELECT 'recent_avg' AS selection, * EXCLUDE (age) FROM panel_series WHERE age > 0 AND age <= 900 AND field_name = 'avg'
UNION ALL
SELECT 'day_extremes', * EXCLUDE (age) FROM panel_series
WHERE point_time::DATE = '2026-03-08' AND field_name IN ('min', 'max')
UNION ALL
SELECT 'recent_breaches', * EXCLUDE (age) FROM panel_series WHERE age > 0 AND age <= 300 AND status = 'BREACH'
