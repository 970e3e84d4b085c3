-- uses: json_records
WITH fields AS (
    SELECT *,
           [tokens[list_position(names, name)] FOR name IN ['"host"', '"status"']] AS tag_tokens,
           [tokens[list_position(names, name)] FOR name IN ['"avg"', '"min"', '"max"', '"count"']] AS number_tokens
    FROM json_records WHERE log_name = 'analyzed_metrics' AND (starts_with_object OR is_one_value)
), typed AS (
    SELECT *,
           [CASE WHEN t[1] = '"' THEN t ->> '$' WHEN t[1] NOT IN ('{', '[') THEN t ELSE '' END FOR t IN tag_tokens] AS tags,
           [CASE WHEN t = 'true' THEN 1
                 WHEN regexp_full_match(trim(t, '" '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 THEN nullif(nullif(try_cast(trim(t, '" ') AS DOUBLE), 'inf'), '-inf')
                 ELSE 0 END FOR t IN number_tokens] AS numbers
    FROM fields
)
SELECT record_partition, record_offset, 'server_metrics' AS measurement, tags[1] AS host, tags[2] AS status,
       date_trunc('millisecond', record_time) AS point_time, numbers[1] AS avg_value, numbers[2] AS min_value,
       numbers[3] AS max_value, try_cast(trunc(numbers[4]) AS BIGINT) AS sample_count
FROM typed
