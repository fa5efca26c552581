-- Each publisher's messages per five minutes, within and beyond the quota.
SELECT publisher_id,
    time_bucket(INTERVAL 5 MINUTE, publish_ts, 'UTC') AS window_start,
    least(count(DISTINCT message_id), 30) AS admitted,
    greatest(count(DISTINCT message_id) - 30, 0) AS overflowed
FROM inbound_messages
WHERE publisher_id IS NOT NULL
GROUP BY ALL
