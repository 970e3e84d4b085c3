-- uses: stream_alert_incidents
WITH RECURSIVE starts AS (
    SELECT host, time_bucket(INTERVAL 5 SECONDS, first_time) AS slot FROM stream_alert_incidents
), links AS (
    SELECT a.host, b.host AS other FROM starts a JOIN starts b USING (slot) GROUP BY ALL HAVING count(*) >= 2
), reached AS (
    SELECT DISTINCT host, host AS member FROM starts
    UNION
    SELECT r.host, l.other FROM reached r JOIN links l ON l.host = r.member
)
SELECT host, min(member) AS group_host, count(*) AS group_size FROM reached GROUP BY host
