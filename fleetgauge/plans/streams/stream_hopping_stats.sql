-- uses: timed_samples
SELECT host, metric_name, minute_start - to_minutes(age) AS window_start, count(*) AS sample_count,
       min(metric_value) AS min_value, max(metric_value) AS max_value, avg(metric_value) AS avg_value
FROM (SELECT *, unnest(range(5)) AS age FROM timed_samples)
GROUP BY ALL
