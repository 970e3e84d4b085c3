-- uses: good_records
WITH graces AS (SELECT unnest([0, 10, 30, 60, 300]) AS grace_seconds),
windows AS (
    SELECT grace_seconds, count(*) AS records, count(kept_value) AS kept,
           (avg(kept_value) > 85) <> (avg(metric_value) > 85) AS verdict_differs
    FROM (
        SELECT *, if(stream_time < window_start + to_seconds(60 + grace_seconds), metric_value, NULL) AS kept_value
        FROM good_records JOIN graces ON true
    )
    GROUP BY grace_seconds, host, window_start
)
SELECT grace_seconds, coalesce(sum(kept), 0)::BIGINT AS kept_records,
       coalesce(sum(records - kept), 0)::BIGINT AS dropped_records,
       count(*) FILTER (kept < records) AS windows_touched, count(*) FILTER (kept = 0) AS windows_lost,
       count(*) FILTER (verdict_differs) AS verdicts_changed
FROM graces LEFT JOIN windows USING (grace_seconds)
GROUP BY grace_seconds
