-- uses: timed_samples
SELECT host, metric_name, hour_start, n AS sample_count, sorted[(50 * n + 99) // 100] AS p50,
       sorted[(95 * n + 99) // 100] AS p95, sorted[(99 * n + 99) // 100] AS p99
FROM (
    SELECT host, metric_name, date_trunc('hour', sample_time) AS hour_start, count(*) AS n,
           list_sort(list(metric_value)) AS sorted
    FROM timed_samples
    GROUP BY ALL
)
