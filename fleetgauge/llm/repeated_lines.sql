WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, generate_subscripts(lines, 1) AS place, unnest(lines) AS line FROM split
), judged AS (
    SELECT *, regexp_matches(line, '[^\x20\x09-\x0D]')
        AND row_number() OVER (PARTITION BY line ORDER BY doc_id, place) > 1 AS is_removed
    FROM lines
)
SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_removed), '') AS text,
    count(*) AS n_lines, count(*) FILTER (is_removed) AS n_removed
FROM judged GROUP BY doc_id
