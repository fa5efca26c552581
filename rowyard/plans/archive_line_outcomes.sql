-- Whether each archive line is loaded, a repeat or quarantined.
WITH lines AS (SELECT line_id, line_text AS text FROM archive_lines),
objects AS (
    -- The parser forgives trailing commas, NaN and Infinity, which strict JSON does not.
    SELECT *,
        CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') AND NOT regexp_matches(
            regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'
        ) THEN text END::JSON AS object
    FROM lines
),
sound AS (
    SELECT line_id,
        (object ->> '$.message_id')::BIGINT AS message_id,
        (object ->> '$.publish_ms')::BIGINT AS publish_ms,
        object ->> '$.data' AS data,
        CASE json_type(object, '$.attributes.kind')
            WHEN 'VARCHAR' THEN object ->> '$.attributes.kind' END AS kind,
        CASE json_type(object, '$.attributes.tenant')
            WHEN 'VARCHAR' THEN object ->> '$.attributes.tenant' END AS tenant,
        CASE json_type(object, '$.attributes.route_key')
            WHEN 'VARCHAR' THEN object ->> '$.attributes.route_key' END AS route_key
    FROM objects
    WHERE json_type(object, '$.message_id') IN ('BIGINT', 'UBIGINT')
        AND try_cast(object ->> '$.message_id' AS BIGINT) IS NOT NULL
        AND json_type(object, '$.publish_ms') IN ('BIGINT', 'UBIGINT')
        AND try_cast(object ->> '$.publish_ms' AS BIGINT) BETWEEN 0 AND 253402300799999
        AND ((object ->> '$.data') IS NULL
            OR json_type(object, '$.data') = 'VARCHAR' AND regexp_full_match(
                object ->> '$.data', '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?'
            ))
),
loaded AS (SELECT * FROM sound QUALIFY line_id = min(line_id) OVER (PARTITION BY message_id))
SELECT line_id,
    CASE WHEN loaded.message_id IS NOT NULL THEN 'loaded'
        WHEN sound.message_id IS NOT NULL THEN 'repeat' ELSE 'quarantined' END AS outcome,
    loaded.message_id,
    make_timestamptz(loaded.publish_ms * 1000) AS publish_ts,
    octet_length(from_base64(loaded.data))::BIGINT AS payload_bytes,
    loaded.kind AS name,
    CASE WHEN regexp_full_match(loaded.route_key, '[1-9]|10')
        THEN 'INDIVIDUAL_TEST_' || loaded.route_key END AS narrow_dataset
FROM lines LEFT JOIN sound USING (line_id) LEFT JOIN loaded USING (line_id)
