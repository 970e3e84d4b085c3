-- The points that the dashboard reads, with absent fields as null and their age in seconds.
-- uses: stored_points
SELECT host, status, point_time, if(isfinite(avg_value), avg_value, NULL) AS avg_value,
       if(isfinite(min_value), min_value, NULL) AS min_value, if(isfinite(max_value), max_value, NULL) AS max_value,
       sample_count, epoch(TIMESTAMP '2026-03-10 00:30:00' - point_time) AS age
FROM stored_points WHERE measurement = 'server_metrics'
