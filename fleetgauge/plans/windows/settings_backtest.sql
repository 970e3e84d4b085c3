-- uses: timed_samples
WITH parsed AS (
    SELECT application_id,
           CASE WHEN regexp_full_match(coalesce(window_seconds, ''), '\s*') THEN 60
                WHEN regexp_full_match(window_seconds, '\d+') THEN nullif(try_cast(window_seconds AS INT), 0)
           END AS window_size,
           CASE WHEN regexp_full_match(coalesce(alert_threshold, ''), '\s*') THEN 85
                WHEN regexp_full_match(alert_threshold, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN alert_threshold::DOUBLE
           END AS threshold
    FROM job_settings
), valid AS (
    SELECT * FROM parsed WHERE window_size IS NOT NULL AND threshold IS NOT NULL
), windows AS (
    SELECT application_id, host, sum(metric_value) / count(*) AS mean
    FROM valid JOIN timed_samples ON metric_name = 'cpu_usage'
    GROUP BY application_id, host, time_bucket(to_seconds(window_size), sample_time, TIMESTAMP '1970-01-01')
), counted AS (
    SELECT valid.*, count(mean) AS window_count, count(*) FILTER (mean > threshold) AS alert_count,
           count(*) FILTER (mean > threshold AND mean > 90) AS critical_count,
           count(DISTINCT host) FILTER (mean > threshold) AS alerted_hosts
    FROM valid LEFT JOIN windows USING (application_id)
    GROUP BY ALL
)
SELECT application_id, window_count IS NOT NULL AS is_valid, counted.* EXCLUDE (application_id)
FROM job_settings LEFT JOIN counted USING (application_id)
