-- uses: decoded_alerts, timed_samples
SELECT record_partition, record_offset, a.host, alert_time, count(sample_id) AS mem_count, avg(metric_value) AS mem_avg,
       arg_max(metric_value, (sample_time, sample_id)) AS last_mem, max(sample_time) AS last_mem_time
FROM decoded_alerts a LEFT JOIN timed_samples s
  ON s.host = a.host AND metric_name = 'mem_usage' AND sample_time BETWEEN alert_time - INTERVAL 5 MINUTES AND alert_time
GROUP BY ALL
