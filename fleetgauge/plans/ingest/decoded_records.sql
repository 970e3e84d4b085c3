-- Every raw record with its sample, and the reason why it can't be aggregated, if any.
-- uses: json_records
WITH fields AS (
    SELECT *,
           nullif(tokens[list_position(names, '"host"')], 'null') AS h,
           nullif(tokens[list_position(names, '"metric_name"')], 'null') AS m,
           nullif(tokens[list_position(names, '"value"')], 'null') AS v,
           nullif(tokens[list_position(names, '"timestamp"')], 'null') AS t
    FROM json_records WHERE log_name = 'raw_metrics'
), texts AS (
    SELECT *,
           if(h[1] = '"', h ->> '$', h) AS host,
           if(m[1] = '"', m ->> '$', m) AS metric_name,
           if(v[1] = '"', nullif(trim(v ->> '$'), ''), v) AS value_text,
           if(t[1] = '"', nullif(trim(t ->> '$'), ''), t) AS time_text
    FROM fields
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(value_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity')
                THEN coalesce(try_cast(value_text AS DOUBLE), if(value_text[1] = '-', '-inf', 'inf')::DOUBLE)
           END AS metric_value,
           CASE WHEN regexp_full_match(time_text, '[+-]?\d+') THEN try_cast(time_text AS BIGINT)
                WHEN t[1] <> '"' THEN try_cast(trunc(try_cast(time_text AS DOUBLE)) AS BIGINT)
           END AS payload_ts,
           '[\t-\r\x1c-\x20\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200a}\x{2028}\x{2029}\x{205f}\x{3000}]*' AS blank,
           regexp_full_match(coalesce(host, ''), blank) AS host_is_blank,
           regexp_full_match(coalesce(metric_name, ''), blank) AS metric_is_blank
    FROM texts
)
SELECT record_partition, record_offset, record_time, record_key, payload, host, metric_name, metric_value, payload_ts,
       CASE WHEN NOT starts_with_object OR h[1] IN ('{', '[') OR m[1] IN ('{', '[')
                 OR (value_text IS NOT NULL AND metric_value IS NULL)
                 OR (time_text IS NOT NULL AND payload_ts IS NULL) THEN 'malformed'
            WHEN host_is_blank THEN 'blank_host'
            WHEN metric_is_blank THEN 'blank_metric'
            WHEN metric_value IS NULL THEN 'missing_value'
            WHEN NOT isfinite(metric_value) THEN 'non_finite'
            WHEN record_key IS NULL THEN 'null_key'
       END AS reason
FROM typed
