-- uses: decoded_alerts
WITH hosts AS (
    SELECT host, date_trunc('minute', alert_time) AS minute_start, count(*) AS alerts FROM decoded_alerts GROUP BY ALL
), minutes AS (
    SELECT h.minute_start, sum(h.alerts)::BIGINT AS alert_count, count(*) AS host_count,
           count(*) FILTER (earlier.host IS NULL) AS new_hosts
    FROM hosts h LEFT JOIN hosts earlier
      ON earlier.host = h.host AND earlier.minute_start = h.minute_start - INTERVAL 1 MINUTE
    GROUP BY ALL
)
SELECT *, coalesce(sum(host_count) OVER history, 0) / 30 AS usual_hosts,
       host_count >= 3 AND host_count > 2 * usual_hosts AS is_storm
FROM minutes
WINDOW history AS (ORDER BY minute_start RANGE BETWEEN INTERVAL 30 MINUTES PRECEDING AND INTERVAL 1 MINUTE PRECEDING)
