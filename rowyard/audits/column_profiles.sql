-- A profile of each declared column of each destination.
WITH history AS (
    SELECT 'wide' AS route, 'ALL_TEST' AS dataset, id, name, extra_field, flush_id, committed_ts
    FROM stored_wide
    UNION ALL
    SELECT 'narrow', dataset, id, name, NULL, flush_id, committed_ts FROM stored_narrow
),
cells AS (
    SELECT dataset, committed_ts, 'id' AS column_name, id::VARCHAR AS value FROM history
    UNION ALL
    SELECT dataset, committed_ts, 'name', name FROM history
    UNION ALL
    SELECT dataset, committed_ts, 'extra_field', extra_field FROM history WHERE route = 'wide'
)
SELECT dataset,
    column_name,
    count(*) AS row_count,
    max(committed_ts) AS last_commit_ts,
    count(*) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    min(strlen(value)) AS min_bytes,
    max(strlen(value)) AS max_bytes
FROM cells
GROUP BY ALL
