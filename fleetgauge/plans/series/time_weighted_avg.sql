-- uses: series_instants
WITH stretches AS (
    SELECT *, least(lead(sample_time) OVER (PARTITION BY host ORDER BY sample_time), sample_time + INTERVAL 1 MINUTE) AS stop,
           time_bucket(INTERVAL 5 MINUTES, sample_time) AS own_window
    FROM series_instants WHERE metric_name = 'cpu_usage'
), parts AS (
    SELECT *, epoch(least(stop, window_start + INTERVAL 5 MINUTES) - greatest(sample_time, window_start)) AS seconds
    FROM (SELECT *, unnest([own_window, own_window + INTERVAL 5 MINUTES]) AS window_start FROM stretches)
)
SELECT host, window_start, sum(seconds) AS covered_seconds, sum(metric_value * seconds) / sum(seconds) AS weighted_avg,
       sum(if(metric_value > 85, seconds, 0)) AS seconds_above
FROM parts WHERE seconds > 0
GROUP BY ALL
