-- uses: cpu_minutes
SELECT host, minute_start AS window_start, avg_value::VARCHAR::DECIMAL(38, 1) || '%' AS avg_percent,
       '[' || host || '] cpu_usage: ' || max_value::VARCHAR::DECIMAL(38, 2) AS peak_label,
       CASE WHEN avg_value > 85
            THEN 'ALARM: Host ' || host || ' breached threshold. Avg CPU: ' || avg_value::VARCHAR::DECIMAL(38, 2) || '%'
       END AS alarm_text
FROM cpu_minutes
