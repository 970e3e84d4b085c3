-- The samples whose host and metric name aren't blank.
SELECT sample_id, host, metric_name, metric_value, make_timestamp(epoch_us(sample_time)) AS sample_time
FROM metric_samples
WHERE regexp_matches(
    COLUMNS(['host', 'metric_name']),
    '[^\t-\r\x1c-\x20\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200a}\x{2028}\x{2029}\x{205f}\x{3000}]'
)
