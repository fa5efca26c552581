-- Each table's rows, split by whether their publisher's last assignment has no key.
WITH departed AS (
    SELECT publisher_id, true AS has_left FROM key_assignments
    QUALIFY route_key IS NULL AND 1 = row_number()
        OVER (PARTITION BY publisher_id ORDER BY valid_from DESC, assignment_id DESC)
), stored AS (
    SELECT message_id, publisher_id, unnest([
        'ALL_TEST',
        if(regexp_full_match(attributes['route_key'], '[1-9]|10'),
           'INDIVIDUAL_TEST_' || attributes['route_key'], 'REJECTS')
    ]) AS dataset
    FROM inbound_messages
)
SELECT dataset, count(has_left) AS rows_erased,
       count(DISTINCT publisher_id) FILTER (has_left) AS publishers_erased,
       count(*) - count(has_left) AS rows_kept,
       count(DISTINCT message_id) FILTER (has_left IS NULL) AS ids_kept
FROM stored LEFT JOIN departed USING (publisher_id)
GROUP BY dataset
