-- uses: good_records
SELECT record_partition, record_offset, host, window_start, first(metric_name) OVER so_far AS metric,
       count(*) OVER so_far AS sample_count, sum(metric_value) OVER so_far / sample_count AS avg_value,
       if(avg_value > 90, 'CRITICAL', 'WARNING') AS severity
FROM good_records WHERE NOT is_late
WINDOW so_far AS (PARTITION BY record_partition, host, window_start ORDER BY record_offset)
QUALIFY avg_value > 85
