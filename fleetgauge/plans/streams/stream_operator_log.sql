-- uses: json_records, quarantine_records, good_records
WITH breaches AS (
    SELECT host, max((record_partition, record_offset)) AS last, avg(metric_value) AS mean
    FROM good_records WHERE NOT is_late
    GROUP BY host, window_start HAVING mean > 85
), logged AS (
    SELECT 'raw_metrics' AS log_name, record_partition, record_offset, 'rejected' AS event_kind, reason AS detail
    FROM quarantine_records
    UNION ALL
    SELECT 'raw_metrics', record_partition, record_offset, 'late', NULL FROM good_records WHERE is_late
    UNION ALL
    SELECT 'raw_metrics', last[1], last[2], 'alarm',
           'ALARM: Host ' || host || ' breached threshold. Avg CPU: ' || mean::VARCHAR::DECIMAL(38, 2) || '%'
    FROM breaches
    UNION ALL
    SELECT log_name, record_partition, record_offset, 'rejected', 'unparsable'
    FROM json_records WHERE log_name = 'analyzed_metrics' AND NOT (starts_with_object OR is_one_value)
)
SELECT log_name, record_partition, record_offset, record_time, record_key, payload, event_kind, detail
FROM logged JOIN json_records USING (log_name, record_partition, record_offset)
