-- uses: stored_points
SELECT 'raw' AS tier, *, 1::BIGINT AS point_count FROM stored_points WHERE point_time >= '2026-03-08'
UNION ALL
SELECT 'daily', measurement, host, status, date_trunc('day', point_time),
       avg(avg_value) FILTER (isfinite(avg_value)), min(min_value) FILTER (isfinite(min_value)),
       max(max_value) FILTER (isfinite(max_value)), sum(sample_count)::BIGINT, count(*)
FROM stored_points WHERE point_time < '2026-03-08'
GROUP BY ALL
