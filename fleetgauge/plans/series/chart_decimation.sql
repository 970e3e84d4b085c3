-- uses: timed_samples
SELECT sample_id, host, metric_name, metric_value, sample_time
FROM timed_samples
WINDOW period AS (PARTITION BY host, metric_name, time_bucket(INTERVAL 10 MINUTES, sample_time))
QUALIFY 1 IN (
    row_number() OVER (period ORDER BY sample_time, sample_id),
    row_number() OVER (period ORDER BY sample_time DESC, sample_id DESC),
    row_number() OVER (period ORDER BY metric_value, sample_time, sample_id),
    row_number() OVER (period ORDER BY metric_value DESC, sample_time, sample_id)
)
