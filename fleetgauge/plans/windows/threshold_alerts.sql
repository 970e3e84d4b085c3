-- uses: tumbling_stats
SELECT host, window_start, metric, avg_value, 85::DOUBLE AS threshold,
       if(avg_value > 90, 'CRITICAL', 'WARNING') AS severity,
       format(
           '{{"type":"THRESHOLD_BREACH","host":{},"metric":{},"avg":{},"threshold":85.00,"severity":"{}"}}',
           to_json(host), to_json(metric), avg_value::VARCHAR::DECIMAL(38, 2)::VARCHAR, severity
       ) AS payload
FROM tumbling_stats WHERE avg_value > 85
