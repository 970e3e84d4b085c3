-- uses: good_records
SELECT host, window_start, record_partition, record_offset, metric_name, payload_host
FROM good_records
QUALIFY row_number() OVER (PARTITION BY host, window_start ORDER BY record_partition, record_offset) = 1
