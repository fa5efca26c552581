-- What each destination keeps when whole flushes expire after 72 hours.
WITH history AS (
    SELECT 'wide' AS route, 'ALL_TEST' AS dataset, id, name, extra_field, flush_id, committed_ts
    FROM stored_wide
    UNION ALL
    SELECT 'narrow', dataset, id, name, NULL, flush_id, committed_ts FROM stored_narrow
),
judged AS (
    SELECT *,
        max(committed_ts) OVER (PARTITION BY flush_id)
            >= max(committed_ts) OVER () - INTERVAL 72 HOUR AS kept
    FROM history
)
SELECT dataset,
    count(*) FILTER (kept) AS rows_kept,
    count(*) FILTER (NOT kept) AS rows_removed,
    count(DISTINCT flush_id) FILTER (kept) AS flushes_kept,
    min(committed_ts) FILTER (kept) AS oldest_kept_ts
FROM judged
GROUP BY dataset
