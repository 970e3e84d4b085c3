-- The same as one row per present field.
-- uses: points_to_series
SELECT * EXCLUDE (measurement), epoch(TIMESTAMP '2026-03-10 00:30:00' - point_time) AS age
FROM points_to_series WHERE measurement = 'server_metrics'
