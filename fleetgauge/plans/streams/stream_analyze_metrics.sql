-- uses: final_summaries
SELECT host, window_start, metric, sample_count, rounded_avg::DOUBLE AS avg_value, rounded_min::DOUBLE AS min_value,
       rounded_max::DOUBLE AS max_value, status, severity
FROM final_summaries
