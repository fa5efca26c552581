-- Every keyed row in the shared table's columns.
WITH typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(row_fields['id'], '-?[0-9]+')
            THEN try_cast(row_fields['id'] AS BIGINT) END AS id
    FROM keyed_rows
)
SELECT row_id,
    id,
    row_fields['name'] AS name,
    row_fields['extra_field'] AS extra_field,
    row_fields['id'] IS NOT NULL AND id IS NULL AS id_invalid
FROM typed
