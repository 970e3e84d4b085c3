-- uses: cpu_minutes
SELECT minute_start, bucket_floor::INT AS bucket_floor, count(*) FILTER (own_floor = bucket_floor) AS host_count,
       host_count / count(*) AS host_share
FROM (
    SELECT minute_start, least(greatest(floor(avg_value / 5) * 5, 0), 95) AS own_floor,
           unnest(range(0, 100, 5)) AS bucket_floor
    FROM cpu_minutes
)
GROUP BY minute_start, bucket_floor
