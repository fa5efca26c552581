-- Each routed row's destination id, which is its key if that is legal.
SELECT row_id,
    tag,
    CASE WHEN regexp_full_match(route_key, '[1-9]|10') THEN route_key END AS destination
FROM keyed_rows
WHERE tag IN ('wide', 'narrow')
