-- uses: status_instants
SELECT host, date_trunc('hour', point_time) AS hour_start, count(*) AS point_count,
       count(*) FILTER (in_breach AND NOT was) AS to_breach, count(*) FILTER (was AND NOT in_breach) AS to_normal,
       to_breach + to_normal >= 4 AS is_flapping
FROM (SELECT *, lag(in_breach) OVER (PARTITION BY host ORDER BY point_time) AS was FROM status_instants)
GROUP BY host, hour_start
HAVING to_breach + to_normal > 0
