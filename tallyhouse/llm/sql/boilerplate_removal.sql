WITH split AS (
    SELECT doc_id, source, coalesce(text, '') AS text, string_split(coalesce(text, ''), chr(10)) AS parts
    FROM documents
),
numbered AS (
    SELECT doc_id, source, text = '' AS is_empty, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM split
),
lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM numbered
),
spread AS (
    SELECT content, content <> '' AND count(DISTINCT source) >= 10 AS widespread
    FROM lines
    GROUP BY content
)
SELECT
    doc_id,
    coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT widespread), '') AS text,
    count(*) FILTER (NOT is_empty) AS n_lines,
    count(*) FILTER (widespread) AS n_removed
FROM lines JOIN spread USING (content)
GROUP BY doc_id
