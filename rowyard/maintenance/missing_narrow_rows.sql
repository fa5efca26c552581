-- The rows of which a flush has more wide than narrow copies.
WITH history AS (
    SELECT 'wide' AS route, 'ALL_TEST' AS dataset, id, name, extra_field, flush_id, committed_ts
    FROM stored_wide
    UNION ALL
    SELECT 'narrow', dataset, id, name, NULL, flush_id, committed_ts FROM stored_narrow
)
SELECT flush_id, id, name,
    count(*) FILTER (route = 'wide') - count(*) FILTER (route = 'narrow') AS rows_added,
    count(*) FILTER (route = 'wide') AS narrow_rows
FROM history
GROUP BY ALL
HAVING rows_added > 0
