-- uses: panel_points
SELECT minute_start, count(*) AS host_count, count(*) FILTER (status = 'BREACH') AS breaching_hosts,
       sum(sample_count)::BIGINT AS true_samples, sum(avg_value * sample_count) / sum(sample_count) AS fleet_avg,
       max(avg_value) AS top_avg
FROM (
    SELECT *, date_trunc('minute', point_time) AS minute_start
    FROM panel_points WHERE avg_value IS NOT NULL AND sample_count > 0
    QUALIFY row_number() OVER (PARTITION BY host, minute_start ORDER BY sample_count DESC, point_time DESC, status) = 1
)
GROUP BY minute_start
