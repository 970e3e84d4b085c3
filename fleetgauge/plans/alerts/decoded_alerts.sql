-- The keyed records of the alert log that are one object of the alert type with a finite average.
-- uses: json_records
SELECT record_partition, record_offset, record_key AS host, record_time AS alert_time,
       try_cast(tokens[list_position(names, '"avg"')] AS DOUBLE) AS avg_value,
       tokens[list_position(names, '"severity"')] = '"CRITICAL"' AS is_critical
FROM json_records
WHERE log_name = 'metric_alerts' AND record_key IS NOT NULL AND is_one_value
  AND tokens[list_position(names, '"type"')] = '"THRESHOLD_BREACH"' AND isfinite(avg_value)
