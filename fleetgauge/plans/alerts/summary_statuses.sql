-- The keyed records of the summary log that are one object, with their status.
-- uses: json_records
SELECT record_key AS host, record_time AS summary_time, tokens[list_position(names, '"status"')] ->> '$' AS status
FROM json_records WHERE log_name = 'analyzed_metrics' AND record_key IS NOT NULL AND is_one_value
