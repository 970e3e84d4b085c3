-- uses: panel_points
SELECT host, status, point_time, avg_value,
       CASE WHEN avg_value >= 85 THEN 'red' WHEN avg_value >= 75 THEN 'yellow' ELSE 'green' END AS band
FROM panel_points WHERE avg_value IS NOT NULL
