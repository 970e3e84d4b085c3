-- uses: panel_points
SELECT host, status, point_time, avg_value
FROM panel_points WHERE age > 0 AND age <= 60 AND avg_value IS NOT NULL
QUALIFY point_time = max(point_time) OVER (PARTITION BY host, status)
