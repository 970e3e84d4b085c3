-- uses: good_records
SELECT record_partition, record_offset, host, record_time, window_start + INTERVAL 1 MINUTE AS window_end, stream_time,
       CASE WHEN is_late THEN 'late' WHEN stream_time >= window_end THEN 'in_grace' ELSE 'on_time' END AS outcome
FROM good_records
