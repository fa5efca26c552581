-- The undeclared fields of each output.
WITH routed AS (
    SELECT *,
        count(*) OVER (PARTITION BY tag) AS tag_rows,
        CASE tag WHEN 'wide' THEN ['id', 'name', 'extra_field'] ELSE ['id', 'name'] END AS declared
    FROM keyed_rows
    WHERE tag IN ('wide', 'narrow')
),
entries AS (
    SELECT *, unnest(map_keys(row_fields)) AS field_name, unnest(map_values(row_fields)) AS value
    FROM routed
),
unknown AS (
    SELECT *,
        translate(trim(field_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS tidied
    FROM entries
    WHERE NOT list_contains(declared, field_name)
)
SELECT tag,
    field_name,
    count(*) AS row_count,
    count(*) / max(tag_rows) AS row_share,
    coalesce(sum(strlen(value)), 0)::BIGINT AS dropped_bytes,
    min(emitted_ts) AS first_seen,
    max(emitted_ts) AS last_seen,
    max(tidied) FILTER (list_contains(declared, tidied)) AS resembles
FROM unknown
GROUP BY ALL
