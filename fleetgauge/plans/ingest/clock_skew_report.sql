-- uses: good_records
SELECT host, count(*) AS record_count, min(skew) AS min_skew_ms,
       list_sort(list(skew))[(count(*) + 1) // 2] AS median_skew_ms, max(skew) AS max_skew_ms,
       count(*) FILTER (payload_ts NOT BETWEEN epoch_ms(window_start) AND epoch_ms(window_start) + 59999) AS moved_count
FROM (
    SELECT *, (payload_ts::HUGEINT - epoch_ms(date_trunc('millisecond', record_time)))::DOUBLE AS skew
    FROM good_records WHERE payload_ts IS NOT NULL
)
GROUP BY host
