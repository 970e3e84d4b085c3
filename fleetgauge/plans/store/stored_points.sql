-- The stored points, with their time in UTC.
SELECT measurement, host, status, make_timestamp(epoch_us(point_time)) AS point_time,
       avg_value, min_value, max_value, sample_count
FROM server_points
