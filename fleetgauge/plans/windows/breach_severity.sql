-- uses: cpu_minutes
SELECT host, minute_start AS window_start, sample_count, avg_value, if(avg_value > 85, 'BREACH', 'NORMAL') AS status,
       CASE WHEN avg_value > 90 THEN 'CRITICAL' WHEN avg_value > 75 THEN 'WARNING' ELSE 'OK' END AS severity
FROM cpu_minutes
