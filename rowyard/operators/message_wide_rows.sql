-- The wide row of each delivery.
SELECT message_id AS id, attributes['kind'] AS name, attributes['tenant'] AS extra_field
FROM inbound_messages
