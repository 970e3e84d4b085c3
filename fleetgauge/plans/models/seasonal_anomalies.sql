-- uses: panel_points
WITH loads AS (
    SELECT host, status, point_time, avg_value, hour(point_time) AS hour_of_day
    FROM panel_points WHERE host <> '' AND avg_value IS NOT NULL
), medians AS (
    SELECT host, hour_of_day, list(avg_value) AS history, (count(*) + 1) // 2 AS middle,
           list_sort(history)[middle] AS expected_value
    FROM loads WHERE point_time < '2026-03-09'
    GROUP BY host, hour_of_day
    HAVING count(*) >= 5
), baselines AS (
    SELECT host, hour_of_day, expected_value,
           greatest(1.4826 * list_sort([abs(v - expected_value) FOR v IN history])[middle], 1) AS spread
    FROM medians
)
SELECT host, status, point_time, avg_value, expected_value, spread, (avg_value - expected_value) / spread AS score,
       coalesce(abs(score) > 3.500001, false) AS is_anomaly
FROM loads LEFT JOIN baselines USING (host, hour_of_day)
WHERE point_time >= '2026-03-09'
