-- uses: good_records
SELECT host, window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       first(payload_host ORDER BY record_partition, record_offset) AS first_host,
       first(metric_name ORDER BY record_partition, record_offset) AS metric,
       count(*) AS sample_count, sum(metric_value) AS sum_value, min(metric_value) AS min_value,
       max(metric_value) AS max_value, sum(metric_value) / count(*) AS avg_value
FROM good_records
GROUP BY host, window_start
