-- Each publisher's bursts, parted by more than five silent minutes.
WITH marked AS (
    SELECT *,
        publish_ts > lag(publish_ts) OVER (PARTITION BY publisher_id ORDER BY publish_ts)
            + INTERVAL 5 MINUTE AS starts_anew
    FROM inbound_messages
    WHERE publisher_id IS NOT NULL
),
numbered AS (
    SELECT *,
        count(*) FILTER (starts_anew) OVER (PARTITION BY publisher_id ORDER BY publish_ts) AS burst
    FROM marked
)
SELECT publisher_id,
    min(publish_ts) AS first_ts,
    max(publish_ts) AS last_ts,
    count(*) AS deliveries,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes
FROM numbered
GROUP BY publisher_id, burst
