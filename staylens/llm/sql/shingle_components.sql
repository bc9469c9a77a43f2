-- uses: document_words
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, translate(
        string_agg(word, ' ') OVER ahead, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS shingle
    FROM document_words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY place <= greatest(n_words - 3, 1)
), sized AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM sized AS one JOIN sized AS other USING (shingle)
    WHERE one.doc_id <> other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other_id FROM documents
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, (SELECT count(*) FROM sized WHERE sized.doc_id = reached.doc_id) AS n_shingles,
       min(other_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links
FROM reached
GROUP BY doc_id
