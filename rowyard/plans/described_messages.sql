-- A readable line per delivery.
SELECT message_id,
    publish_ts,
    octet_length(payload)::BIGINT AS payload_bytes,
    try(decode(payload)) AS payload_text,
    coalesce(cardinality(attributes), 0)::INTEGER AS attribute_count,
    attributes['kind'] AS kind,
    attributes['tenant'] AS tenant
FROM inbound_messages
