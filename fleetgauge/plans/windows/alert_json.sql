-- uses: breach_severity
SELECT host, window_start,
       format(
           '{{"type":"THRESHOLD_BREACH","host":{},"metric":"cpu_usage","avg":{},"threshold":85.00,"severity":"{}"}}',
           to_json(host), avg_value::VARCHAR::DECIMAL(38, 2)::VARCHAR, severity
       ) AS payload
FROM breach_severity WHERE status = 'BREACH'
