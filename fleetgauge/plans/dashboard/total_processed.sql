-- uses: panel_points
SELECT host, status, sum(sample_count)::BIGINT AS total_count
FROM panel_points WHERE age > 0 AND age <= 300 AND sample_count IS NOT NULL
GROUP BY ALL
