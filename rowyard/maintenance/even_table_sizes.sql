-- The per-key tables' sizes before and after they are evened out.
WITH sizes AS (SELECT dataset, count(*) AS size FROM stored_narrow GROUP BY dataset),
targets AS (
    SELECT 'INDIVIDUAL_TEST_' || key AS dataset,
        ((SELECT count(*) FROM stored_narrow) + 10 - key) // 10 AS target
    FROM range(1, 11) AS keys (key)
)
SELECT dataset,
    coalesce(size, 0) AS rows_before,
    coalesce(target, 0) AS rows_after,
    greatest(rows_after - rows_before, 0) AS moved_in,
    greatest(rows_before - rows_after, 0) AS moved_out
FROM sizes FULL JOIN targets USING (dataset)
