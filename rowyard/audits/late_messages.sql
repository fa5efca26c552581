-- The messages over five minutes behind their publisher's latest event so far.
WITH messages AS (SELECT DISTINCT ON (message_id) * FROM inbound_messages),
marked AS (
    SELECT message_id, publisher_id, event_ts,
        max(event_ts) OVER (
            PARTITION BY publisher_id ORDER BY publish_ts, message_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS high_mark_ts
    FROM messages
    WHERE publisher_id IS NOT NULL AND event_ts IS NOT NULL
)
SELECT *, (epoch_us(high_mark_ts) - epoch_us(event_ts)) // 1000 AS behind_ms
FROM marked
WHERE epoch_us(high_mark_ts) - epoch_us(event_ts) > 300000000
