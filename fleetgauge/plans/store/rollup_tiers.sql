-- uses: timed_samples
SELECT tier_seconds, host, metric_name, time_bucket(to_seconds(tier_seconds), sample_time) AS window_start,
       count(*) AS sample_count, sum(metric_value) AS sum_value, min(metric_value) AS min_value,
       max(metric_value) AS max_value, sum(metric_value) / count(*) AS avg_value
FROM (SELECT *, unnest([60, 600, 3600]) AS tier_seconds FROM timed_samples)
GROUP BY ALL
