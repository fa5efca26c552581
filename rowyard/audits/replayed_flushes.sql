-- The flushes whose sorted rows equal those of an earlier flush.
WITH history AS (
    SELECT 'wide' AS route, 'ALL_TEST' AS dataset, id, name, extra_field, flush_id, committed_ts
    FROM stored_wide
    UNION ALL
    SELECT 'narrow', dataset, id, name, NULL, flush_id, committed_ts FROM stored_narrow
),
flushes AS (
    SELECT route,
        flush_id,
        min(committed_ts) AS first_ts,
        list_sort(list(json_array(id, name, extra_field)::VARCHAR)) AS content
    FROM history
    GROUP BY ALL
)
SELECT route,
    flush_id,
    first_value(flush_id) OVER (PARTITION BY route, content ORDER BY first_ts, flush_id)
        AS original_flush_id,
    len(content) AS row_count
FROM flushes
QUALIFY flush_id != original_flush_id
