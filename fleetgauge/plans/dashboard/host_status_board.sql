-- uses: threshold_bands
SELECT host, point_time AS last_time, status, avg_value, band AS avg_band, point_time < '2026-03-10 00:29:00' AS is_stale,
       count(*) FILTER (status = 'BREACH' AND point_time >= '2026-03-10 00:25:00') OVER (PARTITION BY host) AS breach_points,
       if(breach_points > 0, 'red', 'green') AS breach_band
FROM threshold_bands WHERE point_time < '2026-03-10 00:30:00'
QUALIFY row_number() OVER (PARTITION BY host ORDER BY point_time DESC, status) = 1
