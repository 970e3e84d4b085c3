-- uses: coalesced_updates, good_records
WITH points AS (
    SELECT host, status, date_trunc('millisecond', update_time) AS point_time, sample_count, avg_value
    FROM coalesced_updates
    QUALIFY sample_count = max(sample_count) OVER (PARTITION BY host, status, point_time)
), truth AS (
    SELECT host, count(*) AS true_samples
    FROM good_records WHERE NOT is_late AND record_time >= '2026-03-10 00:25:00' AND record_time < '2026-03-10 00:30:00'
    GROUP BY host
)
SELECT host, status, count(*) AS point_count, sum(sample_count)::BIGINT AS total_processed,
       (arg_max(avg_value, point_time) FILTER (point_time >= '2026-03-10 00:29:00'))::VARCHAR::DECIMAL(18, 2)::DOUBLE
           AS current_avg,
       true_samples
FROM points JOIN truth USING (host)
WHERE point_time >= '2026-03-10 00:25:00' AND point_time < '2026-03-10 00:30:00'
GROUP BY ALL
