-- uses: decoded_alerts
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY host ORDER BY alert_time, record_partition, record_offset) AS place,
           count(*) OVER (
               PARTITION BY host ORDER BY epoch_us(alert_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 119999999 FOLLOWING
           ) AS last_held
    FROM decoded_alerts
), notified AS (
    SELECT * FROM numbered WHERE place = 1
    UNION ALL
    SELECT a.* FROM notified n JOIN numbered a ON a.host = n.host AND a.place = n.last_held + 1
)
SELECT record_partition, record_offset, host, alert_time, avg_value, last_held - place AS held_count FROM notified
