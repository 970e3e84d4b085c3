-- uses: json_records
SELECT log_name, record_partition, count(*) AS record_count,
       min(record_offset) AS first_offset, max(record_offset) AS last_offset,
       count(*) FILTER (step > 1) AS hole_count, coalesce(sum(step - 1), 0)::BIGINT AS missing_offsets,
       count(*) FILTER (lag_micros > 0) AS out_of_order_count, max(lag_micros) // 1000 AS max_lag_ms
FROM (
    SELECT log_name, record_partition, record_offset, record_offset - lag(record_offset) OVER log AS step,
           epoch_us(max(record_time) OVER log) - epoch_us(record_time) AS lag_micros
    FROM json_records
    WINDOW log AS (PARTITION BY log_name, record_partition ORDER BY record_offset)
)
GROUP BY ALL
