WITH split AS (
    SELECT doc_id, item_id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words, row_number() OVER () AS number
    FROM (
        SELECT doc_id, text, false AS is_item FROM documents
        UNION ALL BY NAME
        SELECT item_id, text, true AS is_item FROM benchmark
    )
), placed AS (
    SELECT * EXCLUDE (words), len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM split
), onward AS (
    SELECT *, list(word) OVER ahead AS next_words
    FROM placed
    WINDOW ahead AS (PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), windows AS (
    SELECT item_id, next_words AS passage, len(next_words) AS width
    FROM onward
    WHERE is_item AND len(next_words) = least(13, n_words)
), occurrences AS (
    SELECT doc_id, place, next_words[:width] AS passage
    FROM onward, (SELECT DISTINCT width FROM windows)
    WHERE NOT is_item
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS place
    FROM occurrences JOIN windows USING (passage)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
WHERE NOT is_item
GROUP BY doc_id
