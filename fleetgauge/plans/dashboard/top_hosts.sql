-- uses: timed_samples
SELECT period_start, row_number() OVER (PARTITION BY period_start ORDER BY avg_value DESC, host)::INT AS host_rank,
       host, avg_value, sample_count
FROM (
    SELECT time_bucket(INTERVAL 5 MINUTES, sample_time) AS period_start, host,
           sum(metric_value) / count(*) AS avg_value, count(*) AS sample_count
    FROM timed_samples WHERE metric_name = 'cpu_usage'
    GROUP BY ALL
)
QUALIFY host_rank <= 10
