-- Wide and narrow rows of one element within five minutes, and those left over.
WITH wide AS (SELECT * FROM keyed_rows WHERE tag = 'wide'),
narrow AS (SELECT * FROM keyed_rows WHERE tag = 'narrow')
SELECT coalesce(w.element_id, n.element_id) AS element_id,
    w.row_id AS wide_row_id,
    n.row_id AS narrow_row_id,
    CASE WHEN w.row_id IS NOT NULL AND n.row_id IS NOT NULL
        THEN w.route_key IS NOT DISTINCT FROM n.route_key END AS same_key
FROM wide AS w
FULL JOIN narrow AS n ON w.element_id = n.element_id
    AND abs(epoch_us(w.emitted_ts) - epoch_us(n.emitted_ts)) <= 300000000
