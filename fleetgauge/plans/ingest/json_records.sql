-- The records of the three logs, with the top-level fields of the object that their payload starts
-- with. Fields are listed last first, as JSON text. Values may be nested three deep.
WITH records AS (
    SELECT 'raw_metrics' AS log_name, * FROM raw_metrics
    UNION ALL BY NAME SELECT 'analyzed_metrics' AS log_name, * FROM analyzed_metrics
    UNION ALL BY NAME SELECT 'metric_alerts' AS log_name, * FROM metric_alerts
)
SELECT log_name, record_partition, record_offset, make_timestamp(epoch_us(record_time)) AS record_time,
       record_key, payload, object <> '' AS starts_with_object, is_one_value, names, tokens
FROM (
    SELECT *,
           '[ \t\n\r]*' AS gap,
           '"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*"' AS quoted,
           quoted || '|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null' AS scalar,
           replace(replace('\{_(?:N_:_(?:V)_(?:,_N_:_(?:V)_)*)?\}', '_', gap), 'N', quoted) AS object_of,
           scalar || '|' || object_of || '|' || replace('\[_(?:(?:V)_(?:,_(?:V)_)*)?\]', '_', gap) AS value_of,
           replace(value_of, 'V', replace(value_of, 'V', scalar)) AS inner_value,
           '(' || quoted || ')' || gap || ':' || gap || '(' || inner_value || ')' AS member,
           coalesce(regexp_extract(payload, '^' || gap || replace(object_of, 'V', inner_value)), '') AS object,
           coalesce(regexp_full_match(payload, gap || '(?:' || replace(value_of, 'V', inner_value) || ')' || gap), false)
               AS is_one_value,
           list_reverse(regexp_extract_all(object, member, 1)) AS names,
           list_reverse(regexp_extract_all(object, member, 2)) AS tokens
    FROM records
)
