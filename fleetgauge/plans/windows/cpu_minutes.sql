-- Each host's CPU samples, reduced to one row per minute.
-- uses: timed_samples
SELECT host, minute_start, count(*) AS sample_count, sum(metric_value) / count(*) AS avg_value,
       max(metric_value) AS max_value
FROM timed_samples WHERE metric_name = 'cpu_usage'
GROUP BY ALL
