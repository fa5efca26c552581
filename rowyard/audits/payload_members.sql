-- The top-level members of the payloads, by sender version and JSON type.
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
used AS (
    SELECT message_id, publish_ts, object,
        coalesce(attributes['version'], 'unknown') AS sender_version,
        count(*) OVER (PARTITION BY sender_version) AS total
    FROM objects
    WHERE object IS NOT NULL
),
members AS (
    SELECT DISTINCT ON (message_id, member.key) used.*, member.key, member.type
    FROM used, LATERAL json_each(used.object) AS member
    ORDER BY message_id, member.key, member.id
)
SELECT sender_version,
    key AS member_name,
    CASE WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(type) END AS json_type,
    count(*) AS messages,
    count(*) / max(total) AS message_share,
    min(publish_ts) AS first_seen
FROM members
GROUP BY ALL
