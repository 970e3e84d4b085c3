SELECT record_partition, record_key, count(*) AS estimated_count,
       sum(count(*)) OVER (PARTITION BY record_partition)::BIGINT AS partition_records
FROM raw_metrics WHERE record_key IS NOT NULL
GROUP BY record_partition, record_key
QUALIFY estimated_count * 50 >= partition_records
