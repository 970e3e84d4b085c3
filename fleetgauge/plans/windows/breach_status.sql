-- uses: tumbling_stats
SELECT host, window_start, avg_value, if(avg_value > 85, 'BREACH', 'NORMAL') AS status, 85 - avg_value AS headroom
FROM tumbling_stats
