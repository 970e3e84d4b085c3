-- uses: panel_series
SELECT host, field_name, count(*) AS breach_points
FROM panel_series WHERE age > 0 AND age <= 300 AND status = 'BREACH'
GROUP BY ALL
