-- The members of the archive line of every delivery.
SELECT (publish_ts AT TIME ZONE 'UTC')::DATE AS archive_day, message_id,
       (micros - (micros % 1000 + 1000) % 1000) // 1000 AS publish_ms, publisher_id,
       to_base64(payload) AS data,
       [entry.key FOR entry IN entries] AS attribute_names,
       [entry.value FOR entry IN entries] AS attribute_values
FROM (SELECT *, epoch_us(publish_ts) AS micros, list_sort(map_entries(attributes)) AS entries
      FROM inbound_messages)
