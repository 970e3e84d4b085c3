-- The valid samples that have a time, with their minute.
-- uses: validate_metrics
SELECT *, date_trunc('minute', sample_time) AS minute_start FROM validate_metrics WHERE sample_time IS NOT NULL
