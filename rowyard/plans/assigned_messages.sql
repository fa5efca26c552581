-- Each message under the assignment that was in force when it was published.
WITH messages AS (SELECT DISTINCT ON (message_id) * FROM inbound_messages)
SELECT message_id AS id,
    attributes['kind'] AS name,
    CASE WHEN regexp_full_match(route_key, '[1-9]|10')
        THEN 'INDIVIDUAL_TEST_' || route_key ELSE 'REJECTS' END AS dataset,
    assignment_id
FROM messages AS m
LEFT JOIN key_assignments AS a ON a.publisher_id = m.publisher_id AND a.valid_from <= m.publish_ts
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY valid_from DESC, assignment_id DESC) = 1
