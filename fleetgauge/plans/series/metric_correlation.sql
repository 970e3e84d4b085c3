-- uses: series_minutes
SELECT host, a.metric_name AS metric_a, b.metric_name AS metric_b, count(*) AS shared_minutes,
       CASE WHEN min(a.mean) = max(a.mean) OR min(b.mean) = max(b.mean) THEN NULL
            WHEN abs(corr(a.mean, b.mean)) < 1e-6 THEN 0
            ELSE corr(a.mean, b.mean)
       END AS correlation
FROM series_minutes a JOIN series_minutes b USING (host, minute_start)
WHERE a.metric_name < b.metric_name
GROUP BY ALL
HAVING count(*) >= 10
