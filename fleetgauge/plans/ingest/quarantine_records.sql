-- uses: decoded_records
SELECT record_partition, record_offset, record_time, record_key, payload, reason
FROM decoded_records WHERE reason IS NOT NULL
