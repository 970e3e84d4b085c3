-- uses: panel_points
SELECT host, status, point_time, row_number() OVER (PARTITION BY host, status ORDER BY point_time DESC)::INT AS recency,
       avg_value, min_value, max_value, sample_count
FROM panel_points WHERE age > 0 AND age <= 300 AND coalesce(avg_value, min_value, max_value, sample_count) IS NOT NULL
QUALIFY recency <= 20
