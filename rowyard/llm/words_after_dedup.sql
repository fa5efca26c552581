-- Each document's words, less those in a window of 13 that a smaller doc_id has too.
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS word_no FROM split
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 13 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM numbered
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY word_no ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), firsts AS (
    SELECT passage, min(doc_id) AS first_id FROM windows GROUP BY passage
), judged AS (
    SELECT doc_id, word, word_no, bool_or(coalesce(first_id < doc_id, false))
        OVER (PARTITION BY doc_id ORDER BY word_no ROWS 12 PRECEDING) AS removed
    FROM windows LEFT JOIN firsts USING (passage)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY word_no) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
