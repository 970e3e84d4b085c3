-- uses: summary_to_points
SELECT host, point_time, status, avg_value, sample_count,
       max(point_time) FILTER (status = 'BREACH') OVER (PARTITION BY host) AS last_breach_time
FROM summary_to_points WHERE host <> '' AND status IN ('BREACH', 'NORMAL')
QUALIFY row_number() OVER (PARTITION BY host ORDER BY point_time DESC, record_partition DESC, record_offset DESC) = 1
