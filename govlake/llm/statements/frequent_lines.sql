WITH split AS (
    SELECT row_number() OVER () AS row_id, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
),
lines AS (
    SELECT row_id, doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS place FROM split
),
keyed AS MATERIALIZED (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
),
frequent AS (
    SELECT line_key, max(doc_id) AS holder
    FROM (SELECT DISTINCT line_key, doc_id FROM keyed WHERE length(line_key) >= 40)
    GROUP BY line_key
    HAVING count(*) >= 5
),
judged AS (
    SELECT *, holder IS NOT NULL AND doc_id IS DISTINCT FROM holder AS dropped
    FROM keyed LEFT JOIN frequent USING (line_key)
)
SELECT doc_id,
       count(*) AS n_lines,
       count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged
GROUP BY row_id, doc_id
