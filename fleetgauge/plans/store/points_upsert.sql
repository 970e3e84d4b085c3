-- uses: stored_points
WITH written AS (
    SELECT measurement, host, status, make_timestamp(epoch_us(point_time)) AS point_time,
           arg_max(avg_value, write_seq) FILTER (isfinite(avg_value)) AS new_avg,
           arg_max(min_value, write_seq) FILTER (isfinite(min_value)) AS new_min,
           arg_max(max_value, write_seq) FILTER (isfinite(max_value)) AS new_max,
           arg_max(sample_count, write_seq) FILTER (sample_count IS NOT NULL) AS new_count
    FROM point_writes
    GROUP BY ALL
)
SELECT measurement, host, status, point_time, coalesce(new_avg, avg_value) AS avg_value,
       coalesce(new_min, min_value) AS min_value, coalesce(new_max, max_value) AS max_value,
       coalesce(new_count, sample_count) AS sample_count,
       CASE WHEN s.host IS NULL THEN 'inserted' WHEN w.host IS NULL THEN 'kept' ELSE 'updated' END AS change_kind
FROM stored_points s FULL JOIN written w USING (measurement, host, status, point_time)
