SELECT measurement, host, status, make_timestamp(epoch_us(point_time)) AS point_time,
       arg_max(field_value, write_seq) FILTER (field_name = 'avg') AS avg_value,
       arg_max(field_value, write_seq) FILTER (field_name = 'min') AS min_value,
       arg_max(field_value, write_seq) FILTER (field_name = 'max') AS max_value,
       try_cast(trunc(arg_max(field_value, write_seq) FILTER (field_name = 'count')) AS BIGINT) AS sample_count
FROM series_values WHERE field_name IN ('avg', 'min', 'max', 'count') AND isfinite(field_value)
GROUP BY ALL
