-- uses: document_words
WITH RECURSIVE windows AS (
    SELECT doc_id, place, count(*) OVER five AS width, string_agg(word, ' ') OVER five AS words
    FROM document_words
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, translate(words, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS shingle
    FROM windows
    WHERE width = 5 OR place = 1
), sizes AS MATERIALIZED (
    SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT own, other
    FROM (
        SELECT a.doc_id AS own, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
        GROUP BY ALL
    )
    JOIN sizes a ON a.doc_id = own
    JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON reached.other = links.own
)
SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles, component_id, coalesce(n_links, 0) AS n_links
FROM (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id)
LEFT JOIN sizes USING (doc_id)
LEFT JOIN (SELECT own AS doc_id, count(*) AS n_links FROM links GROUP BY own) USING (doc_id)
