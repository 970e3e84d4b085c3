-- uses: breach_severity
SELECT host, severity, count(*) AS window_count, max(window_start) AS last_window_start FROM breach_severity GROUP BY ALL
