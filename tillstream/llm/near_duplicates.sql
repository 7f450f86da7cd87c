-- Each document's group of near duplicates, by counting the shingles that every pair shares.
WITH RECURSIVE
numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc, unnest([
        array_to_string(words[start:start + 4], ' ')
        FOR start IN generate_series(1, greatest(len(words) - 4, 1))
    ]) AS shingle
    FROM numbered
    WHERE len(words) > 0
),
sizes AS (SELECT doc, count(*) AS n FROM shingles GROUP BY doc),
common AS (
    SELECT a.doc, b.doc AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc <> b.doc
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT common.doc, other
    FROM common JOIN sizes a ON a.doc = common.doc JOIN sizes b ON b.doc = other
    WHERE 100 * common.n >= 80 * (a.n + b.n - common.n)
),
reached(doc, other) AS (
    SELECT doc, doc FROM numbered
    UNION
    SELECT reached.doc, links.other FROM reached JOIN links ON links.doc = reached.other
),
components AS (
    SELECT reached.doc, min(doc_id) AS component_id
    FROM reached JOIN numbered ON numbered.doc = other
    GROUP BY ALL
)
SELECT doc_id, coalesce(sizes.n, 0) AS n_shingles, component_id,
    (SELECT count(*) FROM links WHERE links.doc = numbered.doc) AS n_links
FROM numbered JOIN components USING (doc) LEFT JOIN sizes USING (doc)
