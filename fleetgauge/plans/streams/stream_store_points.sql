-- uses: last_written_points
SELECT * EXCLUDE (record_partition, record_offset) FROM last_written_points
