-- The rows that the standard routes accept, with their tables.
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
)
SELECT dataset, 'gps_test' AS table_name, id, name, extra_field FROM accepted
