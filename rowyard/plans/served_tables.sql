-- What each of the twelve standard tables holds after a load, an expiry and a stream of messages.
WITH datasets AS (
    SELECT 'ALL_TEST' AS dataset, 'id,name,extra_field' AS column_names
    UNION ALL SELECT 'INDIVIDUAL_TEST_' || key, 'id,name' FROM range(11) keys(key)
), loaded AS (
    SELECT *, max(committed_ts) OVER (PARTITION BY flush_id)
                  >= TIMESTAMPTZ '2025-02-27 00:00:00+00' AS retained
    FROM (SELECT 'ALL_TEST' AS dataset, * FROM stored_wide
          UNION ALL BY NAME
          SELECT * FROM stored_narrow SEMI JOIN datasets USING (dataset) WHERE dataset != 'ALL_TEST')
), final AS (
    SELECT dataset, id, name, extra_field FROM loaded WHERE retained
    UNION ALL
    SELECT 'ALL_TEST', message_id, attributes['kind'], attributes['tenant'] FROM inbound_messages
    UNION ALL
    SELECT 'INDIVIDUAL_TEST_' || attributes['route_key'], message_id, attributes['kind'], NULL
    FROM inbound_messages WHERE regexp_full_match(attributes['route_key'], '[1-9]|10')
)
SELECT dataset,
       (SELECT count(*) FROM loaded WHERE dataset = d.dataset) AS rows_loaded,
       (SELECT count(*) FROM loaded WHERE dataset = d.dataset AND retained) AS rows_retained,
       (SELECT count(*) FROM final WHERE dataset = d.dataset) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM final) WHERE dataset = d.dataset) AS distinct_rows,
       column_names
FROM datasets d
