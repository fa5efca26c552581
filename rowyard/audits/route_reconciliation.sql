-- Each flush's rows in both routes, and those without a partner.
WITH wide AS (SELECT flush_id, id, name FROM stored_wide),
narrow AS (SELECT flush_id, id, name FROM stored_narrow),
kinds AS (
    SELECT flush_id, 'wide' AS kind FROM wide
    UNION ALL
    SELECT flush_id, 'narrow' FROM narrow
    UNION ALL
    SELECT flush_id, 'only wide' FROM (FROM wide EXCEPT ALL FROM narrow)
    UNION ALL
    SELECT flush_id, 'only narrow' FROM (FROM narrow EXCEPT ALL FROM wide)
)
SELECT flush_id,
    count(*) FILTER (kind = 'wide') AS wide_rows,
    count(*) FILTER (kind = 'narrow') AS narrow_rows,
    count(*) FILTER (kind = 'only wide') AS only_wide,
    count(*) FILTER (kind = 'only narrow') AS only_narrow,
    CASE WHEN wide_rows = 0 THEN 'missing_wide'
        WHEN narrow_rows = 0 THEN 'missing_narrow'
        WHEN only_wide + only_narrow = 0 THEN 'equal' ELSE 'different' END AS verdict
FROM kinds
GROUP BY flush_id
