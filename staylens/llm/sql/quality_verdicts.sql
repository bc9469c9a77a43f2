-- uses: document_words
WITH windows AS (
    SELECT *, CASE WHEN place + 7 <= n_words THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM document_words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
), judged AS (
    SELECT *, count(passage) OVER (PARTITION BY doc_id, passage) > 1 AS repeats FROM windows
), covered AS (
    SELECT *,
           bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING) AS repeated
    FROM judged
), by_words AS (
    SELECT doc_id, count(word) AS n_words, coalesce(sum(length(word)), 0)::BIGINT AS word_chars,
           coalesce(sum(len(regexp_extract_all(word, '[#*$%&|<>]'))), 0)::BIGINT AS n_symbols,
           count(word) FILTER (repeated) AS n_repeat_words
    FROM documents LEFT JOIN covered USING (doc_id)
    GROUP BY doc_id
), lines AS (
    SELECT *, lower(regexp_replace(line, '\PL+', '', 'g')) AS letters
    FROM (
        SELECT doc_id, source, content, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
               count(DISTINCT content) OVER (PARTITION BY source) AS source_documents
        FROM (SELECT *, coalesce(md5(text), '') AS content FROM documents)
    )
), marked AS (
    SELECT *,
           letters <> '' AND count(DISTINCT content) OVER (PARTITION BY source, letters)
               > greatest(4, 0.01 * source_documents) AS boilerplate,
           CASE WHEN regexp_matches(line, '[^\x20\x09-\x0D]') THEN line END AS worded
    FROM lines
), by_lines AS (
    SELECT doc_id, count(worded) - count(DISTINCT worded) AS n_dup_lines,
           sum(length(line)) AS line_chars, count(*) FILTER (boilerplate) AS n_removed_lines,
           coalesce(sum(length(line)) FILTER (boilerplate), 0)::BIGINT AS n_removed_chars
    FROM marked
    GROUP BY doc_id
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed AND 100 * n_removed_chars <= 60 * line_chars AS kept,
       n_removed_lines, n_removed_chars
FROM by_words JOIN by_lines USING (doc_id)
