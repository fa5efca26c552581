-- The hours in which a key was far from its median for that time of day.
WITH counts AS (
    SELECT attributes['route_key'] AS route_key,
        date_trunc('hour', publish_ts AT TIME ZONE 'UTC') AS utc_hour,
        count(DISTINCT message_id) AS counted
    FROM inbound_messages
    WHERE regexp_full_match(attributes['route_key'], '[1-9]|10')
    GROUP BY ALL
),
days AS (SELECT DISTINCT date_trunc('day', utc_hour) AS utc_day FROM counts),
hours AS (SELECT utc_day + to_hours(unnest(range(24))) AS utc_hour FROM days),
cells AS (SELECT utc_hour, unnest(range(1, 11))::VARCHAR AS route_key FROM hours),
centred AS (
    SELECT route_key, utc_hour,
        coalesce(counted, 0) AS messages,
        median(messages) OVER (PARTITION BY route_key, hour(utc_hour)) AS usual
    FROM cells LEFT JOIN counts USING (route_key, utc_hour)
)
SELECT route_key,
    utc_hour AT TIME ZONE 'UTC' AS hour_start,
    messages,
    usual,
    median(abs(messages - usual)) OVER (PARTITION BY route_key, hour(utc_hour)) AS spread,
    CASE WHEN messages > usual THEN 'high' ELSE 'low' END AS direction
FROM centred
QUALIFY abs(messages - usual) > 5 * spread + 5
