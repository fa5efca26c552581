-- Each record's first message, with its sends and deliveries.
WITH messages AS (
    SELECT message_id, publish_ts, connection_id, seq_no, count(*) AS copies
    FROM inbound_messages
    GROUP BY ALL
)
SELECT message_id, publish_ts, connection_id, seq_no,
    count(*) OVER record AS sends,
    (sum(copies) OVER record)::BIGINT AS deliveries
FROM messages
WHERE connection_id IS NOT NULL AND seq_no IS NOT NULL
WINDOW record AS (PARTITION BY connection_id, seq_no)
QUALIFY row_number() OVER (PARTITION BY connection_id, seq_no ORDER BY publish_ts, message_id) = 1
UNION ALL
SELECT message_id, publish_ts, connection_id, seq_no, 1, copies
FROM messages
WHERE connection_id IS NULL OR seq_no IS NULL
