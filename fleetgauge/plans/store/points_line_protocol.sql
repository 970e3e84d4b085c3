-- Holds for numbers that DuckDB prints without an exponent.
-- uses: points_to_series
SELECT measurement, host, status, point_time,
       concat_ws(
           ' ',
           concat_ws(
               ',',
               regexp_replace(measurement, '[, ]', '\\\0', 'g'),
               'host=' || regexp_replace(nullif(host, ''), '[, =]', '\\\0', 'g'),
               'status=' || regexp_replace(nullif(status, ''), '[, =]', '\\\0', 'g')
           ).replace(chr(9), '\t').replace(chr(10), '\n').replace(chr(13), '\r'),
           string_agg(
               field_name || '=' || if(field_name = 'count', field_value::BIGINT || 'i', field_value::VARCHAR),
               ',' ORDER BY field_name
           ),
           epoch_ms(date_trunc('millisecond', point_time))
       ) AS line_text
FROM points_to_series
GROUP BY measurement, host, status, point_time
