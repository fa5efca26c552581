-- The rows of the flushes that both routes had committed at the reporting instant.
WITH history AS (
    SELECT 'wide' AS route, 'ALL_TEST' AS dataset, id, name, extra_field, flush_id, committed_ts
    FROM stored_wide
    UNION ALL
    SELECT 'narrow', dataset, id, name, NULL, flush_id, committed_ts FROM stored_narrow
)
SELECT dataset, flush_id, id, name, extra_field
FROM history
WHERE flush_id IN (
    SELECT flush_id FROM stored_wide
    INTERSECT
    SELECT flush_id FROM stored_narrow
    EXCEPT
    SELECT flush_id FROM history WHERE committed_ts > TIMESTAMPTZ '2025-03-01 12:00:00+00'
)
