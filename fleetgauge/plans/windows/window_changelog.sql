-- uses: good_records
SELECT record_partition, record_offset, host, window_start, first(metric_name) OVER so_far AS metric,
       max(record_time) OVER so_far AS update_time, count(*) OVER so_far AS sample_count,
       sum(metric_value) OVER so_far AS sum_value, min(metric_value) OVER so_far AS min_value,
       max(metric_value) OVER so_far AS max_value, sum_value / sample_count AS avg_value,
       if(avg_value > 85, 'BREACH', 'NORMAL') AS status
FROM good_records WHERE NOT is_late
WINDOW so_far AS (PARTITION BY host, window_start ORDER BY record_partition, record_offset)
