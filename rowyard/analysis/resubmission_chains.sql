-- Each letter's root and depth, walking down from the roots.
WITH RECURSIVE rooted AS (
    SELECT letter_id, letter_id AS root_id, 0::BIGINT AS depth
    FROM dead_letters AS letter
    ANTI JOIN dead_letters AS parent ON parent.letter_id = letter.parent_id
    UNION ALL
    SELECT child.letter_id, root_id, depth + 1
    FROM rooted JOIN dead_letters AS child ON child.parent_id = rooted.letter_id
)
SELECT letter_id,
    root_id,
    depth,
    nullif(count(root_id) OVER (PARTITION BY root_id), 0) AS family_size,
    root_id IS NULL AS looping
FROM dead_letters LEFT JOIN rooted USING (letter_id)
