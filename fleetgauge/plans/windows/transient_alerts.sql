-- uses: window_changelog
SELECT host, window_start, count(*) AS sample_count, count(*) FILTER (status = 'BREACH') AS alert_count,
       min(u.sample_count) FILTER (status = 'BREACH') AS first_alert_position, max(avg_value) AS peak_avg,
       arg_max(avg_value, u.sample_count) AS final_avg
FROM window_changelog u
GROUP BY host, window_start
HAVING alert_count > 0 AND final_avg <= 85
