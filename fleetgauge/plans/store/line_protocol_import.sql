-- Escaped separators are swapped for private-use characters while the line is cut up.
WITH masked AS (
    SELECT line_id, line_text.replace('\,', chr(57344)).replace('\ ', chr(57345)).replace('\=', chr(57346)) AS line
    FROM point_lines WHERE line_text <> '' AND line_text[1] <> '#'
), sections AS (
    SELECT line_id, split(line, ' ') AS parts, split(parts[1], ',')[1] AS name,
           list_reverse([split(pair, '=') FOR pair IN split(parts[1], ',')[2:]]) AS tags,
           list_reverse([split(pair, '=') FOR pair IN split(parts[2], ',')]) AS fields
    FROM masked
), good AS (
    SELECT line_id,
           translate(name, chr(57344) || chr(57345) || chr(57346), ', =') AS measurement,
           translate(coalesce([p[2] FOR p IN tags IF p[1] = 'host'][1], ''), chr(57344) || chr(57345) || chr(57346), ', =')
               AS host,
           translate(coalesce([p[2] FOR p IN tags IF p[1] = 'status'][1], ''), chr(57344) || chr(57345) || chr(57346), ', =')
               AS status,
           epoch_ms(try_cast(parts[3] AS BIGINT)) AS point_time,
           try_cast([p[2] FOR p IN fields IF p[1] = 'avg'][1] AS DOUBLE) AS avg_value,
           try_cast([p[2] FOR p IN fields IF p[1] = 'min'][1] AS DOUBLE) AS min_value,
           try_cast([p[2] FOR p IN fields IF p[1] = 'max'][1] AS DOUBLE) AS max_value,
           try_cast([p[2][:-2] FOR p IN fields IF p[1] = 'count'][1] AS BIGINT) AS sample_count
    FROM sections
    WHERE len(parts) = 3 AND name <> '' AND regexp_full_match(parts[3], '\d{1,13}')
      AND list_bool_and([len(p) = 2 AND p[1] <> '' AND p[2] <> '' FOR p IN tags || fields])
      AND list_bool_and([
          if(p[1] = 'count',
             regexp_full_match(p[2], '[+-]?\d+i') AND try_cast(p[2][:-2] AS BIGINT) IS NOT NULL,
             regexp_full_match(p[2], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND coalesce(isfinite(try_cast(p[2] AS DOUBLE)), false))
          FOR p IN fields
      ])
)
SELECT line_id, good.line_id IS NOT NULL AS is_valid, good.* EXCLUDE (line_id)
FROM masked LEFT JOIN good USING (line_id)
