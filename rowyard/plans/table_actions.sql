-- Whether a load creates, keeps or cannot use each of its destinations.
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
loads AS (
    SELECT dataset,
        count(*) AS row_count,
        CASE dataset WHEN 'ALL_TEST' THEN ['id INTEGER', 'name STRING', 'extra_field STRING']
            ELSE ['id INTEGER', 'name STRING'] END AS declared
    FROM accepted
    GROUP BY dataset
),
existing AS (
    SELECT dataset, [
        translate(f.field_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            || ' ' || f.field_type
        FOR f IN table_fields
    ] AS fields
    FROM catalog_tables
    WHERE table_name = 'gps_test'
)
SELECT dataset,
    CASE WHEN fields IS NULL THEN 'created'
        WHEN list_has_all(fields, declared) THEN 'kept' ELSE 'mismatch' END AS action,
    len(coalesce(fields, declared))::INTEGER AS column_count,
    CASE action WHEN 'mismatch' THEN 0 ELSE row_count END AS rows_written,
    CASE action WHEN 'mismatch' THEN row_count ELSE 0 END AS rows_refused
FROM loads LEFT JOIN existing USING (dataset)
