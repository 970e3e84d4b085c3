-- uses: timed_samples
SELECT host, minute_start AS window_start,
       format(
           '{{"host":{},"metric":{},"avg":{},"min":{},"max":{},"count":{},"status":"{}"}}',
           to_json(host), to_json(arg_min(metric_name, sample_id)),
           (sum(metric_value) / count(*))::VARCHAR::DECIMAL(38, 2)::VARCHAR,
           min(metric_value)::VARCHAR::DECIMAL(38, 2)::VARCHAR, max(metric_value)::VARCHAR::DECIMAL(38, 2)::VARCHAR,
           count(*), if(sum(metric_value) / count(*) > 85, 'BREACH', 'NORMAL')
       ) AS payload
FROM timed_samples
GROUP BY host, minute_start
