-- Each destination's fate when keys 3, 7 and 9 time out 2, 10 and all times and key 4 refuses.
WITH routed AS (
    SELECT if(tag = 'wide', 'ALL_TEST', 'INDIVIDUAL_TEST_' || route_key) AS dataset,
           if(tag = 'wide', '', route_key) AS key, count(*) AS size
    FROM (SELECT *, row_fields['id'] AS id FROM keyed_rows)
    WHERE (tag = 'wide' OR tag = 'narrow' AND regexp_full_match(route_key, '[1-9]|10'))
      AND (id IS NULL OR regexp_full_match(id, '-?[0-9]+') AND try_cast(id AS BIGINT) IS NOT NULL)
    GROUP BY ALL
), tried AS (
    SELECT *, unnest([10, 2]) AS retry_limit,
           CASE key WHEN '3' THEN 2 WHEN '7' THEN 10 WHEN '9' THEN 11 ELSE 0 END AS timeouts
    FROM routed
)
SELECT retry_limit, dataset, (least(timeouts, retry_limit) + 1)::BIGINT AS attempts,
       CASE WHEN key = '4' THEN 'rejected' WHEN timeouts > retry_limit THEN 'exhausted'
            ELSE 'written' END AS outcome,
       if(outcome = 'written', size, 0) AS rows_written,
       if(key = '4', 0, size) AS rows_stored, if(key = '4', size, 0) AS rows_dead
FROM tried
