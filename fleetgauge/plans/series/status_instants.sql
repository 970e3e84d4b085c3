-- Whether each host was in breach at each of its times.
-- uses: panel_points
SELECT host, point_time, bool_or(status = 'BREACH') AS in_breach
FROM panel_points WHERE status IN ('BREACH', 'NORMAL')
GROUP BY ALL
