SELECT record_partition, record_offset, make_timestamp(epoch_us(record_time)) AS record_time, record_key, payload
FROM raw_metrics
