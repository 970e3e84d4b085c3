-- uses: final_summaries
SELECT window_start, 'server_metrics' AS measurement, host, status, date_trunc('millisecond', update_time) AS point_time,
       rounded_avg::DOUBLE AS avg_value, rounded_min::DOUBLE AS min_value, rounded_max::DOUBLE AS max_value, sample_count
FROM final_summaries
