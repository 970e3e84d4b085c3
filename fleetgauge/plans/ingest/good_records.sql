-- The raw records that can be aggregated, with their window and their partition's stream time.
-- uses: decoded_records
SELECT *, stream_time >= window_start + INTERVAL 70 SECONDS AS is_late
FROM (
    SELECT record_partition, record_offset, record_time, record_key AS host, host AS payload_host,
           metric_name, metric_value, payload_ts, date_trunc('minute', record_time) AS window_start,
           max(record_time) OVER (PARTITION BY record_partition ORDER BY record_offset) AS stream_time
    FROM decoded_records WHERE reason IS NULL
)
