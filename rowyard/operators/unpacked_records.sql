-- One routed or refused row per element of each message's records.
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
elements AS (
    SELECT message_id,
        attributes['route_key'] AS route_key,
        unnest(range(json_array_length(object, '$.records')::BIGINT))::INTEGER AS record_no,
        unnest(json_extract(object, '$.records[*]')) AS element
    FROM objects
    WHERE json_type(object, '$.records') = 'ARRAY'
),
judged AS (
    SELECT *,
        CASE WHEN regexp_full_match(element ->> '$.id', '-?[0-9]+')
            THEN try_cast(element ->> '$.id' AS BIGINT) END AS number,
        CASE
            WHEN json_type(element) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN (element ->> '$.id') IS NOT NULL AND number IS NULL THEN 'bad_id'
            WHEN NOT regexp_full_match(coalesce(route_key, ''), '[1-9]|10') THEN 'bad_key'
        END AS reason
    FROM elements
)
SELECT message_id,
    record_no,
    CASE WHEN reason IS NULL THEN 'INDIVIDUAL_TEST_' || route_key END AS dataset,
    CASE WHEN reason IS NULL THEN number END AS id,
    CASE WHEN reason IS NULL THEN element ->> '$.name' END AS name,
    reason
FROM judged
