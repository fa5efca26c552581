-- What each configured route does with each row of its tag.
WITH offers AS (
    SELECT route_name, row_id, table_name, per_key, route_key,
        dataset_stem || CASE WHEN per_key THEN route_key ELSE '' END AS dataset,
        [row_fields[f.field_name] FOR f IN declared_fields] AS raw_values,
        [
            CASE WHEN f.field_type IS DISTINCT FROM 'INTEGER' THEN row_fields[f.field_name]
                WHEN regexp_full_match(row_fields[f.field_name], '-?[0-9]+')
                THEN try_cast(row_fields[f.field_name] AS BIGINT)::VARCHAR END
            FOR f IN declared_fields
        ] AS typed_values
    FROM route_defs JOIN keyed_rows ON tag = source_tag
),
judged AS (
    SELECT *,
        CASE
            WHEN per_key AND NOT regexp_full_match(coalesce(route_key, ''), '[1-9]|10')
                THEN 'bad_key'
            WHEN NOT regexp_full_match(dataset, '[A-Za-z0-9_]{1,64}')
                OR NOT regexp_full_match(table_name, '[A-Za-z0-9_]{1,64}') THEN 'bad_name'
            WHEN list_count(typed_values) < list_count(raw_values) THEN 'bad_value'
        END AS reason
    FROM offers
)
SELECT route_name, row_id, dataset, table_name, typed_values AS field_values, reason
FROM judged WHERE reason IS NULL
UNION ALL
SELECT route_name, row_id, NULL, NULL, NULL, reason FROM judged WHERE reason IS NOT NULL
