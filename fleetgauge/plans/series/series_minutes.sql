-- Each series, reduced to its mean per minute.
-- uses: timed_samples
SELECT host, metric_name, minute_start,
       if(min(metric_value) = max(metric_value), min(metric_value), avg(metric_value)) AS mean
FROM timed_samples
GROUP BY ALL
