-- uses: json_records
WITH objects AS (
    SELECT log_name, record_key, record_time, tokens, [name ->> '$' FOR name IN names] AS given,
           CASE log_name WHEN 'raw_metrics' THEN ['host', 'metric_name', 'value', 'timestamp']
                         WHEN 'analyzed_metrics' THEN ['host', 'metric', 'avg', 'min', 'max', 'count', 'status']
                         ELSE ['type', 'host', 'metric', 'avg', 'threshold', 'severity'] END AS expected,
           count(*) OVER (PARTITION BY log_name) AS log_size
    FROM json_records WHERE starts_with_object AND is_one_value
), fields AS (
    SELECT *, unnest(list_distinct(given || expected)) AS field_name FROM objects
)
SELECT log_name, field_name,
       CASE coalesce(tokens[list_position(given, field_name)][1], '')
            WHEN '' THEN 'missing' WHEN '"' THEN 'string' WHEN '{' THEN 'object' WHEN '[' THEN 'array'
            WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' WHEN 'n' THEN 'null' ELSE 'number' END AS json_type,
       list_contains(expected, field_name) AS is_expected, count(*) AS record_count,
       count(DISTINCT record_key) AS key_count, min(record_time) AS first_time, max(record_time) AS last_time,
       count(*) / any_value(log_size) AS record_share
FROM fields
GROUP BY ALL
