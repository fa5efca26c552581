-- How often each row is stored before and after a load is appended twice.
WITH typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(row_fields['id'], '-?[0-9]+')
            THEN try_cast(row_fields['id'] AS BIGINT) END AS id
    FROM keyed_rows
),
accepted AS (
    SELECT row_id,
        CASE tag WHEN 'wide' THEN 'ALL_TEST' ELSE 'INDIVIDUAL_TEST_' || route_key END AS dataset,
        id,
        row_fields['name'] AS name,
        CASE tag WHEN 'wide' THEN row_fields['extra_field'] END AS extra_field
    FROM typed
    WHERE (tag = 'wide' OR tag = 'narrow' AND regexp_full_match(route_key, '[1-9]|10'))
        AND (id IS NOT NULL OR row_fields['id'] IS NULL)
),
copies AS (
    SELECT 'ALL_TEST' AS dataset, id, name, extra_field, 1 AS stored, 0 AS added FROM stored_wide
    UNION ALL
    SELECT dataset, id, name, NULL, 1, 0 FROM stored_narrow
    UNION ALL
    SELECT dataset, id, name, extra_field, 0, 2 FROM accepted
)
SELECT dataset, id, name, extra_field,
    sum(stored)::BIGINT AS copies_before,
    sum(stored + added)::BIGINT AS copies_after
FROM copies
GROUP BY ALL
