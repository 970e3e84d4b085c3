-- uses: stored_points
SELECT * FROM (
    SELECT measurement, host, status, point_time, unnest(['avg', 'min', 'max', 'count']) AS field_name,
           unnest([avg_value, min_value, max_value, sample_count::DOUBLE]) AS field_value
    FROM stored_points
)
WHERE isfinite(field_value)
