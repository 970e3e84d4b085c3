-- uses: series_minutes
WITH observations AS (
    SELECT host, minute_start, c.mean AS cpu_avg, m.mean AS mem_avg
    FROM series_minutes c JOIN series_minutes m USING (host, minute_start)
    WHERE c.metric_name = 'cpu_usage' AND m.metric_name = 'mem_usage'
), fitted AS (
    SELECT host, avg(cpu_avg) AS cpu_mean, avg(mem_avg) AS mem_mean, var_pop(cpu_avg) + 1 AS cpu_variance,
           var_pop(mem_avg) + 1 AS mem_variance, covar_pop(cpu_avg, mem_avg) / cpu_variance AS slope
    FROM observations WHERE minute_start < '2026-03-10'
    GROUP BY host
    HAVING count(*) >= 20
)
SELECT host, minute_start, cpu_avg, mem_avg,
       (cpu_avg - cpu_mean) ** 2 / cpu_variance
           + (mem_avg - mem_mean - slope * (cpu_avg - cpu_mean)) ** 2 / (mem_variance - slope ** 2 * cpu_variance) AS score,
       score > 13.8 AS is_anomaly
FROM observations JOIN fitted USING (host)
WHERE minute_start >= '2026-03-10'
