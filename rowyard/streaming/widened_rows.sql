-- The shared table when speed is stored only from the widening on.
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
    CASE WHEN emitted_ts >= TIMESTAMPTZ '2025-03-07 00:00:00+00'
        THEN row_fields['speed'] END AS speed
FROM typed
WHERE tag = 'wide' AND (id IS NOT NULL OR row_fields['id'] IS NULL)
