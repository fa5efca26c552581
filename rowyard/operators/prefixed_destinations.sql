-- Each routed row's prefixed destination id and its legal key.
WITH routed AS (
    SELECT row_id, tag, CASE WHEN regexp_full_match(route_key, '[1-9]|10') THEN route_key END AS key
    FROM keyed_rows
    WHERE tag IN ('wide', 'narrow')
)
SELECT row_id,
    tag,
    CASE tag WHEN 'wide' THEN 'a' ELSE 'i' END || key AS destination,
    key AS route_key
FROM routed
