-- The deliveries of each destination and event day.
WITH dated AS (
    SELECT CASE WHEN regexp_full_match(attributes['route_key'], '[1-9]|10')
            THEN 'INDIVIDUAL_TEST_' || attributes['route_key'] ELSE 'REJECTS' END AS dataset,
        coalesce(event_ts BETWEEN publish_ts - INTERVAL 168 HOUR AND publish_ts, false) AS trusted,
        (publish_ts AT TIME ZONE 'UTC')::DATE AS publish_day,
        CASE WHEN trusted THEN (event_ts AT TIME ZONE 'UTC')::DATE ELSE publish_day END AS event_day
    FROM inbound_messages
)
SELECT dataset,
    event_day,
    count(*) AS row_count,
    count(*) FILTER (event_day < publish_day) AS late_rows,
    count(*) FILTER (NOT trusted) AS untrusted_rows
FROM dated
GROUP BY ALL
