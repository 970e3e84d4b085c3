-- Of the summaries for each point, the last by position.
-- uses: summary_to_points
SELECT * FROM summary_to_points
QUALIFY row_number() OVER (PARTITION BY host, status, point_time ORDER BY record_partition DESC, record_offset DESC) = 1
