-- uses: series_instants
SELECT host, time_bucket(INTERVAL 10 MINUTES, sample_time) AS window_start,
       sum(if(metric_value < earlier, metric_value, metric_value - earlier)) AS total_increase,
       sum(seconds) AS elapsed_seconds, total_increase / elapsed_seconds AS rate_per_second,
       count(*) FILTER (metric_value < earlier) AS restart_count
FROM (
    SELECT *, lag(metric_value) OVER series AS earlier, epoch(sample_time - lag(sample_time) OVER series) AS seconds
    FROM series_instants WHERE metric_name = 'net_bytes_total'
    WINDOW series AS (PARTITION BY host ORDER BY sample_time)
)
WHERE earlier IS NOT NULL
GROUP BY host, window_start
