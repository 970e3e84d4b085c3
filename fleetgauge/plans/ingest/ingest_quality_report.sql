-- uses: decoded_records, good_records
SELECT record_key, count(*) AS record_count, count(*) FILTER (NOT is_late) AS accepted_count,
       count(*) FILTER (is_late) AS late_count, count(*) FILTER (reason = 'malformed') AS malformed_count,
       count(*) FILTER (reason <> 'malformed') AS invalid_count,
       count(*) - count(DISTINCT (d.record_time, payload)) AS resent_count,
       count(*) FILTER (NOT is_late AND d.host <> record_key) AS other_host_count,
       count(DISTINCT d.metric_name) FILTER (NOT is_late) AS metric_names
FROM decoded_records d LEFT JOIN good_records USING (record_partition, record_offset)
GROUP BY record_key
