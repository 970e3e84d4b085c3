-- Of a series' samples with the same time, the one received last.
-- uses: timed_samples
SELECT host, metric_name, sample_time, arg_max(metric_value, sample_id) AS metric_value FROM timed_samples GROUP BY ALL
