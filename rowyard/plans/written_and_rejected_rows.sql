-- Where each keyed row ends up.
WITH typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(row_fields['id'], '-?[0-9]+')
            THEN try_cast(row_fields['id'] AS BIGINT) END AS id
    FROM keyed_rows
),
judged AS (
    SELECT *,
        CASE
            WHEN tag NOT IN ('wide', 'narrow') THEN 'unknown_tag'
            WHEN tag = 'narrow' AND NOT regexp_full_match(coalesce(route_key, ''), '[1-9]|10')
                THEN 'bad_key'
            WHEN row_fields['id'] IS NOT NULL AND id IS NULL THEN 'bad_id'
        END AS reason,
        CASE tag WHEN 'wide' THEN 'ALL_TEST' ELSE 'INDIVIDUAL_TEST_' || route_key END AS dataset
    FROM typed
)
SELECT row_id, 'written' AS status, reason, dataset, id, NULL AS raw_id
FROM judged WHERE reason IS NULL
UNION ALL
SELECT row_id, 'rejected', reason, NULL, NULL, row_fields['id']
FROM judged WHERE reason IS NOT NULL
