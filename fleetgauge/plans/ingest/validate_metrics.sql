-- uses: named_samples
SELECT * FROM named_samples WHERE isfinite(metric_value)
