-- uses: series_minutes
SELECT host, metric_name, minute_start, mean AS grid_value, false AS is_filled FROM series_minutes
UNION ALL
SELECT host, metric_name, minute_start + to_minutes(step), mean + (next_mean - mean) * step / distance, true
FROM (
    SELECT *, unnest(range(1, distance)) AS step
    FROM (
        SELECT *, lead(mean) OVER series AS next_mean,
               date_diff('minute', minute_start, lead(minute_start) OVER series) AS distance
        FROM series_minutes
        WINDOW series AS (PARTITION BY host, metric_name ORDER BY minute_start)
        QUALIFY distance <= 11
    )
)
