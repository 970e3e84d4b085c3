-- uses: good_records
SELECT host, metric_name, window_start, count(*) AS sample_count, sum(metric_value) AS sum_value,
       min(metric_value) AS min_value, max(metric_value) AS max_value, sum(metric_value) / count(*) AS avg_value
FROM good_records
GROUP BY ALL
