-- uses: status_instants
WITH stretches AS (
    SELECT *, least(lead(point_time) OVER (PARTITION BY host ORDER BY point_time), point_time + INTERVAL 1 HOUR) AS stop
    FROM status_instants
), parts AS (
    SELECT *, epoch(least(stop, (report_date + 1)::TIMESTAMP) - greatest(point_time, report_date::TIMESTAMP)) AS seconds
    FROM (SELECT *, unnest([point_time::DATE, point_time::DATE + 1]) AS report_date FROM stretches)
)
SELECT host, report_date, sum(seconds) AS observed_seconds, sum(if(in_breach, seconds, 0)) AS breach_seconds,
       breach_seconds / observed_seconds AS breach_share
FROM parts WHERE seconds > 0
GROUP BY host, report_date
