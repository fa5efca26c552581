-- The elements without exactly one wide and one narrow row under one key.
WITH elements AS (
    SELECT element_id,
        count(*) FILTER (tag = 'wide') AS wide_rows,
        count(*) FILTER (tag = 'narrow') AS narrow_rows,
        first(route_key ORDER BY row_id) FILTER (tag = 'wide') AS wide_key,
        first(route_key ORDER BY row_id) FILTER (tag = 'narrow') AS narrow_key
    FROM keyed_rows
    WHERE tag IN ('wide', 'narrow')
    GROUP BY element_id
)
SELECT *,
    CASE WHEN wide_rows = 0 THEN 'missing_wide'
        WHEN narrow_rows = 0 THEN 'missing_narrow'
        WHEN wide_rows > 1 OR narrow_rows > 1 THEN 'repeated'
        WHEN wide_key IS DISTINCT FROM narrow_key THEN 'keys_differ' END AS finding
FROM elements
WHERE finding IS NOT NULL
