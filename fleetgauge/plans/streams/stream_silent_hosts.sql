-- uses: source_records
SELECT record_key AS host, record_time AS last_seen,
       lead(record_time) OVER (PARTITION BY record_key ORDER BY record_time) AS back_at,
       epoch(coalesce(back_at, TIMESTAMP '2026-03-10 00:30:00') - record_time) AS silent_seconds
FROM source_records WHERE record_key IS NOT NULL AND record_time < '2026-03-10 00:30:00'
QUALIFY silent_seconds > 120
