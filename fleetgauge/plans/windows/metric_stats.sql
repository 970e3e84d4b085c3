-- uses: named_samples
SELECT host, metric_name, count(v) AS sample_count, coalesce(sum(v), 0) AS sum_value, coalesce(min(v), 0) AS min_value,
       coalesce(max(v), 0) AS max_value, coalesce(sum(v) / count(v), 0) AS avg_value
FROM (SELECT *, if(isfinite(metric_value), metric_value, NULL) AS v FROM named_samples)
GROUP BY ALL
