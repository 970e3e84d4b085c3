-- uses: timed_samples
SELECT host, count(*) AS sample_count,
       if(abs(regr_slope(metric_value, hours)) < 1e-6, 0, regr_slope(metric_value, hours)) AS slope_per_hour,
       regr_intercept(metric_value, hours) AS level_now,
       CASE WHEN level_now >= 100 THEN 0 WHEN slope_per_hour > 0 THEN (100 - level_now) / slope_per_hour END AS hours_to_full
FROM (SELECT *, epoch(sample_time - TIMESTAMP '2026-03-10 00:30:00') / 3600 AS hours FROM timed_samples)
WHERE metric_name = 'disk_usage' AND hours >= -24 AND hours < 0
GROUP BY host
HAVING count(DISTINCT sample_time) >= 3
