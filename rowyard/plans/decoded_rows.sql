-- The rows and rejections that come of each distinct message's payload.
WITH messages AS (SELECT DISTINCT ON (message_id) * FROM inbound_messages),
texts AS (SELECT *, try(decode(payload)) AS text FROM messages),
objects AS (
    -- The parser forgives trailing commas, NaN and Infinity, which strict JSON does not.
    SELECT *,
        CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') AND NOT regexp_matches(
            regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'
        ) THEN text END::JSON AS object
    FROM texts
),
judged AS (
    SELECT message_id,
        coalesce(attributes['route_key'], '') AS route_key,
        CASE WHEN regexp_full_match(object ->> '$.id', '-?[0-9]+')
            THEN try_cast(object ->> '$.id' AS BIGINT) END AS id,
        object ->> '$.name' AS name,
        object ->> '$.extra_field' AS extra_field,
        CASE WHEN object IS NULL THEN 'malformed'
            WHEN (object ->> '$.id') IS NOT NULL AND id IS NULL THEN 'bad_id' END AS reason
    FROM objects
)
SELECT message_id, 'ALL_TEST' AS dataset, id, name, extra_field, reason
FROM judged WHERE reason IS NULL
UNION ALL
SELECT message_id, 'INDIVIDUAL_TEST_' || route_key, id, name, NULL, NULL
FROM judged WHERE reason IS NULL AND regexp_full_match(route_key, '[1-9]|10')
UNION ALL
SELECT message_id, 'REJECTS', NULL, NULL, NULL, coalesce(reason, 'bad_key')
FROM judged WHERE reason IS NOT NULL OR NOT regexp_full_match(route_key, '[1-9]|10')
