-- A backlog is one batch, so each window is written once.
-- uses: final_summaries
SELECT 'summaries' AS output, host AS record_key, update_time AS record_time,
       format(
           '{{"host":{},"metric":{},"avg":{},"min":{},"max":{},"count":{},"status":"{}"}}',
           to_json(host), to_json(metric), rounded_avg::VARCHAR, rounded_min::VARCHAR, rounded_max::VARCHAR,
           sample_count, status
       ) AS payload
FROM final_summaries
UNION ALL
SELECT 'alerts', host, update_time,
       format(
           '{{"type":"THRESHOLD_BREACH","host":{},"metric":{},"avg":{},"threshold":85.00,"severity":"{}"}}',
           to_json(host), to_json(metric), rounded_avg::VARCHAR, severity
       )
FROM final_summaries WHERE status = 'BREACH'
