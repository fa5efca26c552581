-- What becomes of each open letter once the spaces around its key and id are gone.
WITH mended AS (
    SELECT letter_id, tag, row_fields,
        trim(route_key, ' ') AS key,
        trim(row_fields['id'], ' ') AS raw_id
    FROM dead_letters AS letter
    ANTI JOIN dead_letters AS child
        ON child.parent_id = letter.letter_id AND child.letter_id != letter.letter_id
),
judged AS (
    SELECT *,
        CASE WHEN regexp_full_match(raw_id, '-?[0-9]+')
            THEN try_cast(raw_id AS BIGINT) END AS id,
        CASE
            WHEN tag NOT IN ('wide', 'narrow') THEN 'unknown_tag'
            WHEN tag = 'narrow' AND NOT regexp_full_match(coalesce(key, ''), '[1-9]|10')
                THEN 'bad_key'
            WHEN raw_id IS NOT NULL AND id IS NULL THEN 'bad_id'
        END AS reason
    FROM mended
)
SELECT letter_id,
    reason,
    CASE tag WHEN 'wide' THEN 'ALL_TEST' ELSE 'INDIVIDUAL_TEST_' || key END AS dataset,
    id,
    row_fields['name'] AS name,
    CASE tag WHEN 'wide' THEN row_fields['extra_field'] END AS extra_field
FROM judged WHERE reason IS NULL
UNION ALL
SELECT letter_id, reason, NULL, NULL, NULL, NULL FROM judged WHERE reason IS NOT NULL
