-- uses: cpu_minutes
SELECT m.host, m.minute_start, m.avg_value, avg(h.avg_value) AS baseline, greatest(stddev_pop(h.avg_value), 1) AS spread,
       (m.avg_value - baseline) / spread AS score
FROM cpu_minutes m JOIN cpu_minutes h
  ON h.host = m.host AND h.minute_start < m.minute_start AND h.minute_start >= m.minute_start - INTERVAL 15 MINUTES
GROUP BY m.host, m.minute_start, m.avg_value
HAVING count(*) >= 5 AND abs(score) > 3.000001
