-- Each stored row once, in the consumer's first run after it was appended.
SELECT if(committed_ts < TIMESTAMPTZ '2025-02-27 12:00:00+00', 1, 2) AS pass_no,
       dataset, id, name, extra_field, count(*) AS copies
FROM (SELECT 'ALL_TEST' AS dataset, * FROM stored_wide UNION ALL BY NAME FROM stored_narrow)
GROUP BY ALL
