-- The deliveries of each legal tenant, and of all others together.
SELECT CASE WHEN regexp_full_match(attributes['tenant'], '[A-Za-z0-9_]{1,64}')
        THEN 'TENANT_' || lower(attributes['tenant']) ELSE 'REJECTS' END AS dataset,
    count(*) AS row_count,
    count(DISTINCT message_id) AS distinct_ids,
    min(message_id) AS min_id,
    max(message_id) AS max_id
FROM inbound_messages
GROUP BY dataset
