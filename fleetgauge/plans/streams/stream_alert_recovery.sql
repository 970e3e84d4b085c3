-- uses: decoded_alerts, summary_statuses
SELECT record_partition, record_offset, a.host, alert_time, min(summary_time) AS recovered_at,
       epoch(min(summary_time) - alert_time) AS recovery_seconds
FROM decoded_alerts a LEFT JOIN summary_statuses s
  ON s.host = a.host AND status = 'NORMAL' AND summary_time > alert_time AND summary_time <= alert_time + INTERVAL 10 MINUTES
GROUP BY record_partition, record_offset, a.host, alert_time
