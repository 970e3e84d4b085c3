-- uses: window_changelog, good_records
SELECT u.host, u.window_start, record_partition, date_trunc('second', stream_time) AS commit_tick, record_offset,
       update_time, sample_count, min_value, max_value, avg_value, status, count(*) OVER tick AS merged_updates
FROM window_changelog u JOIN good_records USING (record_partition, record_offset)
WINDOW tick AS (PARTITION BY u.host, u.window_start, record_partition, date_trunc('second', stream_time))
QUALIFY record_offset = max(record_offset) OVER tick
