-- uses: last_written_points
SELECT record_partition, count(*) AS stored_points, max(record_offset) AS last_offset, max(point_time) AS newest_point
FROM last_written_points
GROUP BY ALL
