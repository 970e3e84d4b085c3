-- uses: series_instants
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT host, sample_time, metric_value, row_number() OVER series AS place,
           exp(-epoch(sample_time - lag(sample_time) OVER series) / 300) AS weight
    FROM series_instants WHERE metric_name = 'cpu_usage'
    WINDOW series AS (PARTITION BY host ORDER BY sample_time)
), walk AS (
    SELECT *, metric_value AS smoothed_value FROM steps WHERE place = 1
    UNION ALL
    SELECT s.*, s.weight * w.smoothed_value + (1 - s.weight) * s.metric_value
    FROM walk w JOIN steps s ON s.host = w.host AND s.place = w.place + 1
)
SELECT host, sample_time, metric_value, smoothed_value FROM walk
