-- What each routed row keeps of its fields, and how many it loses.
WITH routed AS (
    SELECT *,
        coalesce(map_keys(row_fields), []) AS present,
        CASE tag WHEN 'wide' THEN ['id', 'name', 'extra_field'] ELSE ['id', 'name'] END AS declared
    FROM keyed_rows
    WHERE tag IN ('wide', 'narrow')
),
kept AS (SELECT *, [f FOR f IN declared IF list_contains(present, f)] AS names FROM routed)
SELECT row_id,
    coalesce(array_to_string(names, ','), '') AS kept_fields,
    row_fields['id'] AS id,
    row_fields['name'] AS name,
    CASE tag WHEN 'wide' THEN row_fields['extra_field'] END AS extra_field,
    (len(present) - len(names))::INTEGER AS dropped_count
FROM kept
