-- uses: source_records, good_records
WITH cuts AS (
    SELECT record_partition, min(record_offset) AS cut
    FROM source_records WHERE record_time >= '2026-03-10 00:00:30'
    GROUP BY ALL
)
SELECT run_number, host, window_start, count(*) AS sample_count, sum(metric_value) AS sum_value,
       min(metric_value) AS min_value, max(metric_value) AS max_value
FROM (
    SELECT *, unnest(if(record_offset >= cut, [2], [1, 2])) AS run_number
    FROM good_records LEFT JOIN cuts USING (record_partition)
    WHERE NOT is_late
)
GROUP BY ALL
