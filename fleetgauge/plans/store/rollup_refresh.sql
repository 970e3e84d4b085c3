-- uses: points_upsert
SELECT measurement, host, date_trunc('hour', point_time) AS hour_start, count(*) AS point_count,
       count(*) FILTER (status = 'BREACH') AS breach_points, avg(avg_value) FILTER (isfinite(avg_value)) AS mean_avg,
       max(max_value) FILTER (isfinite(max_value)) AS peak_value, bool_or(change_kind <> 'kept') AS is_refreshed
FROM points_upsert
GROUP BY ALL
