-- The groups that arise from linking documents whose 4-word shingles have a similarity of 0.8.
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT doc_id, list_distinct([concat_ws(' ', four[1], four[2], four[3], four[4]) FOR four IN
        list_zip(words, words[2:], words[3:], words[4:])[:greatest(len(words) - 3, 1)]]) AS shingles
    FROM split
), listed AS MATERIALIZED (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other FROM listed a JOIN listed b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT doc_id, other FROM reached JOIN links ON target = one
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(target) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
