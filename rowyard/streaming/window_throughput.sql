-- Deliveries, messages and bytes per key and five minutes.
SELECT time_bucket(INTERVAL 5 MINUTE, publish_ts, 'UTC') AS window_start,
    CASE WHEN regexp_full_match(attributes['route_key'], '[1-9]|10')
        THEN attributes['route_key'] ELSE 'invalid' END AS route_key,
    count(*) AS deliveries,
    count(DISTINCT message_id) AS messages,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
    count(DISTINCT message_id) / 300 AS per_second
FROM inbound_messages
GROUP BY ALL
