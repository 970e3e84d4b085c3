-- uses: good_records
SELECT record_partition, host, window_start, count(*) AS sample_count, min(metric_value) AS min_value,
       max(metric_value) AS max_value, sum(metric_value) / count(*) AS avg_value,
       if(avg_value > 85, 'BREACH', 'NORMAL') AS status
FROM (SELECT *, max(record_time) OVER (PARTITION BY record_partition) AS final_time FROM good_records)
WHERE NOT is_late AND final_time >= window_start + INTERVAL 70 SECONDS
GROUP BY record_partition, host, window_start
